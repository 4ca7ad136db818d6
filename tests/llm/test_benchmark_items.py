"""Benchmark passages in documents and ranked search, against plain loops over the same rows."""

import hashlib
import math
import random
import re

import pytest
from training_samples import documents, prose, texts

from ledgerline.llm import benchmark_passages as passages
from ledgerline.llm import lexical_search
from ledgerline.llm.benchmark_passages import benchmark_passages, document_benchmark_passages
from ledgerline.llm.lexical_search import search, search_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return WORD.findall((text or "").translate(LOWER))


def quoted():
    """Items, and documents that quote them whole, in part, in other spelling or not at all."""
    known = texts()
    items = {i: known[i] for i in range(3)}
    items |= {10: known[20], 11: known[20], 12: None, 13: " ... ", 14: "Short, one!", 15: "日本語 É7"}
    docs = dict(known)
    opening = " ".join(known[20].split()[:10])
    docs |= {60: f"«{opening.upper()}» 12", 61: " ".join(known[20].split()[:9]), 62: f"é—x {opening}, {opening}"}
    docs |= {63: "not SHORT - one\nbut short", 64: "x日本語 É7 日本語 É7", 65: prose(7, 40) + "\x00" + known[1]}
    docs |= {66: "zz " * 200_000 + known[2]}
    return items, docs


def as_tables(spark, items, docs):
    rows = [(i, t, "clash", 0.5) for i, t in docs.items()]
    return (
        spark.createDataFrame(rows + rows[:2], "doc_id long, text string, item_id string, score double"),
        spark.createDataFrame([(i, t, 1) for i, t in items.items()], "item_id long, text string, doc_id int"),
    )


def plain_passages(items, text, width=10):
    words, hit, found = terms(text), set(), set()
    sizes = {min(width, len(terms(t))) for t in items.values()} - {0}
    at: dict[tuple, list] = {}
    for size in sizes:
        for i in range(len(words) - size + 1):
            at.setdefault(tuple(words[i : i + size]), []).append(i)
    for item, content in items.items():
        own = terms(content)
        for i in range(max(len(own) - width + 1, min(len(own), 1))):
            window = tuple(own[i : i + width])
            for start in at.get(window, ()):
                hit.update(range(start, start + len(window)))
                found.add(str(item))
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("block", [passages.BLOCK_BYTES, 500])
def test_passages_match_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block)
    monkeypatch.setattr(passages, "PIECE_WORDS", 25)
    items, docs = quoted()
    found = benchmark_passages(*as_tables(spark, items, docs)).collect()
    assert len(found) == len(docs) + 2
    for r in found:
        n_words, hit, item_ids = plain_passages(items, docs[r["doc_id"]])
        runs = [(s["first_word"], s["after_word"]) for s in r["spans"]]
        assert (r["n_words"], r["item_ids"]) == (n_words, item_ids)
        assert {w for a, b in runs for w in range(a, b)} == hit
        assert all(b < c for (_, b), (c, _) in zip(runs, runs[1:]))
        for s in r["spans"]:
            text = docs[r["doc_id"]]
            assert terms(text[s["start"] : s["end"]]) == terms(text)[s["first_word"] : s["after_word"]]
            assert terms(text[s["start"]]) and terms(text[s["end"] - 1])
    assert sum(bool(r["spans"]) for r in found) > 8


def test_report_of_passages(spark, tmp_path):
    items, docs = quoted()
    for name, table in zip(("documents", "benchmark"), as_tables(spark, items, docs)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    for r in document_benchmark_passages(spark, str(tmp_path)).collect():
        n_words, hit, item_ids = plain_passages(items, docs[r["doc_id"]])
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert tuple(r)[1:] == (n_words, len(hit), len(item_ids), digest, bool(hit))


def test_passages_without_items_or_documents(spark):
    docs, items = as_tables(spark, *quoted())
    clean = benchmark_passages(docs, items.where("false")).collect()
    assert len(clean) == docs.count() and not any(r["spans"] or r["item_ids"] for r in clean)
    assert max(r["n_words"] for r in clean) > 200_000
    assert benchmark_passages(docs.where("false"), items).count() == 0


def plain_ranking(items, docs, k):
    counted = {d: terms(t) for d, t in docs}
    holding = [set(words) for words in counted.values()]
    n, total = sum(bool(h) for h in holding), sum(map(len, counted.values()))
    found = []
    for item, text in items.items():
        scores = []
        for d, words in counted.items():
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in h for h in holding) + 1)))
                m = 25 + 75 * len(words) * n // total
                tf = words.count(t)
                score += w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, d))
        found += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [lexical_search.BLOCK_BYTES, 300])
def test_search_matches_a_plain_ranking(spark, monkeypatch, tmp_path, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    rng = random.Random(5)
    words = [prose(i, 1)[:-1] for i in range(150)]
    docs = {i: " ".join(rng.choices(words, range(150, 0, -1), k=rng.randint(1, 60))) for i in range(400)}
    docs |= {500 + i: docs[7] for i in range(15)} | {600: None, 601: "", 602: "!?", 603: docs[3].upper() + "É"}
    items = {i: " ".join(rng.choices(words, k=12)) for i in range(20)}
    items |= {30: docs[7], 31: None, 32: "nowhere", 33: f"{words[5]} {words[5]} é", 34: f"{words[0]}"}
    tables = {
        "documents": spark.createDataFrame([(d, t, 2) for d, t in docs.items()], "doc_id long, text string, rank int"),
        "benchmark": spark.createDataFrame([*items.items(), (30, docs[7])], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    found = sorted(tuple(r) for r in search_benchmark(spark, str(tmp_path)).collect())
    assert found == plain_ranking(items, docs.items(), 10)


def test_search_with_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, "red fox"), (4, "red fox"), (4, "red fox"), (4, "blue"), (5, "red " * 300_000)], "doc_id long, text string"
    )
    items = spark.createDataFrame([(1, "fox"), (1, "blue"), (None, "red")], "item_id long, text string")
    rows = search(docs, items).collect()
    assert [r["doc_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["item_id"] == 1] == [4, 4, 4, None]
    assert {r["doc_id"] for r in rows if r["item_id"] is None} == {4, 5, None}
    assert search(docs.where("false"), items).count() == 0
    assert search(documents(spark), items.where("false")).count() == 0
