"""Small tables for the tests of the training-data operators. All texts, addresses, numbers
and keys are made up for these tests."""

from __future__ import annotations

import random

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)) + "."


def changed(text: str, every: int) -> str:
    """The text with every n-th word replaced."""
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


def texts() -> dict[int | None, str | None]:
    """Plain texts, copies, near copies, shared passages, and odd ones."""
    base, passage = prose(1, 300), prose(2, 90)
    found = {i: prose(100 + i, 20 + 13 * i) for i in range(12)}
    found |= {20: base, 21: base, 22: changed(base, 90), 23: changed(base, 40), 24: changed(base, 15)}
    found |= {30: found[5] + "\n" + passage, 31: passage + " " + found[6], 32: passage + passage}
    found |= {40: None, 41: "", 42: " \n\t ", 43: "one", 44: "One", 45: "a b c", 46: "é" * 900, 47: "x" * 70_000}
    found |= {50: "7 7 7", 51: prose(3, 9), 52: prose(3, 9) + " more", 53: "日本語のテキスト"}
    return found


def documents(spark, more: list[tuple] = ()):
    """The texts as rows, with columns whose names the operators use themselves."""
    rows = [(i, t, "s" + str((i or 0) % 4) if i != 10 else None, 0.5, 7) for i, t in texts().items()]
    schema = "doc_id long, text string, source string, score double, start long"
    return spark.createDataFrame([*rows, *more], schema)


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")
