"""Personal data in text: known formats, and a semi-Markov conditional random field.

E-mail and IP addresses, card and phone numbers in their usual formats are found by
pattern. For those written otherwise, a semi-Markov model reads every stretch of text with
digits or an at sign: whole candidate spans are scored by features of the span (numbers of
digits, checksum, separators, brackets), and dynamic programming over spans of bounded
length chooses boundaries and kinds together. The model is trained on a bounded sample of
the text itself, labelled by the known formats.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import small_slices, table_of

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only start where a run of digits starts.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

SPANS = "array<struct<kind:string,start:int,end:int,known:boolean>>"
TRIGGER = re.compile(r"[0-9@]+")
ATOM = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.S)
MOST_ATOMS = 12
BLOCK_ATOMS = 2000
REACH = 24


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; looking back from each at sign keeps this linear."""
    done = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < match.start():
            yield start, match.end()
            done = match.end()


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all data in a known format, leftmost and not overlapping
    within a kind, by kind and start."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in DIGIT_GROUPS.finditer(text):
        digits = NOT_DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of the text around digits and at signs, as far as personal data may reach."""
    begin = end = -1
    for m in TRIGGER.finditer(text):
        if end >= 0 and m.start() - REACH > end:
            yield begin, end
            begin = -1
        if begin < 0:
            begin = max(m.start() - REACH, end, 0)
        end = min(m.end() + REACH, len(text))
    if end >= 0:
        yield begin, end


def features(span: str) -> list[float]:
    """What tells one kind of data from another, over the span as a whole."""
    digits = NOT_DIGITS.sub("", span)
    n = len(digits)
    letters = any(map(str.isalpha, span))
    name, at, host = span.partition("@")
    numeric = not letters and not at
    return [
        1.0,
        float(bool(at and name and "." in host and " " not in span)),
        float(letters and not at),
        float(numeric and span.count(".") == 3 and 4 <= n <= 12),
        float(numeric and 13 <= n <= 19 and luhn(digits)),
        float(numeric and 9 <= n <= 12),
        float(numeric and n < 9 or n > 19),
        float(span[0] == "+"),
        float(numeric and "(" in span and ")" in span),
        float(span.count("(") != span.count(")")),
        float(numeric and span.count("-") + span.count(" ") in (1, 2, 3)),
        min(len(span), 40) / 40,
    ]


def atom_edges(text: str) -> array:
    """Where the atoms of a stretch begin; one more entry closes the last. They cover all of it."""
    return array("q", chain([0], (m.end() for m in ATOM.finditer(text))))


def candidates(
    text: str, edges: array, first: int, last: int
) -> tuple[list[tuple[int, int, int, int]], np.ndarray]:
    """The spans that end with one of the atoms from ``first`` up to ``last``: their own first
    atom and the one after them, start and end, with their features. Ordered by last atom."""
    spans, rows = [], []
    for j in range(first, last):
        end = edges[j + 1]
        if not text[end - 1].isalnum():
            continue
        for i in range(max(0, j - MOST_ATOMS + 1), j + 1):
            start = edges[i]
            if not (text[start].isalnum() or text[start] in "+("):
                continue
            span = text[start:end]
            inner = text[start - 1 : start] + text[end : end + 1]
            if TRIGGER.search(span) and not any(c.isalnum() or c in "@." for c in inner.strip(" \n")):
                spans.append((i, j + 1, start, end))
                rows.append(features(span))
    return spans, np.array(rows, dtype=float)


def best_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The jointly best spans of a stretch: (kind, start, end). Text outside spans scores 0.

    Candidates are made and scored for ``BLOCK_ATOMS`` atoms at a time; for earlier ones only the
    best score and the span that gave it are kept, so that a stretch may be a whole long text.
    """
    edges = atom_edges(text)
    n = len(edges) - 1
    best, origin, kinds = array("d", [0.0]), array("q", [-1]), array("b", [0])
    for first in range(0, n, BLOCK_ATOMS):
        last = min(first + BLOCK_ATOMS, n)
        spans, rows = candidates(text, edges, first, last)
        scores = rows @ weights.T if spans else np.zeros((0, len(KINDS)))
        choice, value = (scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()) if spans else ([], [])
        at = 0
        for j in range(first + 1, last + 1):
            score, came, kind = best[j - 1], -1, 0
            while at < len(spans) and spans[at][1] == j:
                i = spans[at][0]
                if best[i] + value[at] > score:
                    score, came, kind = best[i] + value[at], i, choice[at]
                at += 1
            best.append(score)
            origin.append(came)
            kinds.append(kind)
    out, j = [], n
    while j:
        if origin[j] < 0:
            j -= 1
        else:
            out.append((kinds[j], edges[origin[j]], edges[j]))
            j = origin[j]
    return out[::-1]


def gradient(text: str, gold: dict[tuple[int, int], int], weights: np.ndarray) -> np.ndarray:
    """Of a stretch's log-likelihood, given its true spans and their kinds: the features of
    these less the expected ones, by the forward-backward algorithm over spans."""
    edges = atom_edges(text)
    n = len(edges) - 1
    spans, rows = candidates(text, edges, 0, n)
    out = np.zeros_like(weights)
    if not spans:
        return out
    scores = rows @ weights.T
    joint = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
    into, outof = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
    for k, (i, j, _, _) in enumerate(spans):
        into[j].append((i, joint[k]))
        outof[i].append((j, joint[k]))
    for j in range(1, n + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + x for i, x in into[j])])
    for i in reversed(range(n)):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[j] + x for j, x in outof[i])])
    around = np.array([ahead[i] + behind[j] for i, j, _, _ in spans]) - ahead[n]
    out -= np.exp(scores + around[:, None]).T @ rows
    for k, (_, _, start, end) in enumerate(spans):
        if (start, end) in gold:
            out[gold[start, end]] += rows[k]
    return out


def examples(text: str) -> Iterator[tuple[str, dict[tuple[int, int], int]]]:
    """A stretch with its known spans; if it has a phone number, also with the country
    code left out, so that the model learns national numbers."""
    spans = known_spans(text)
    yield text, {(start, end): kind for kind, start, end in spans}
    for kind, start, end in spans:
        code = re.match(r"\+[0-9]+ (?=[(0-9])", text[start:end])
        if KINDS[kind] == "phone" and code:
            yield text[:start] + text[start + code.end() : end], {(start, end - code.end()): kind}


def train(texts: list[str], rounds: int = 12, rate: float = 0.3, decay: float = 1e-3) -> np.ndarray:
    """Weights (kind, feature) learned from stretches of text labelled by the known formats."""
    weights = np.zeros((len(KINDS), len(features("0"))))
    labelled = [e for t in texts for e in examples(t)]
    for turn in range(rounds):
        for text, gold in labelled:
            weights += rate / (1 + turn) * (gradient(text, gold, weights) - decay * weights)
    return weights


def fit(docs: DataFrame, sample: int = 400) -> np.ndarray:
    """Train on up to ``sample`` stretches from about 50 times as many of ``docs`` (doc_id,
    text), chosen by hash."""
    share = min(1.0, 50 * sample / max(1, docs.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                t[begin : min(end, begin + 200)]
                for t in batch.column("text").to_pylist()
                if t
                for begin, end in stretches(t)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["text"])

    found = docs.where(draw < share).select("text").mapInArrow(cut, "text string").distinct()
    return train([r["text"] for r in found.orderBy(F.xxhash64("text"), "text").limit(sample).collect()])


def all_spans(text: str, weights: np.ndarray) -> list[dict]:
    """Known spans, and those of the model that touch none of them; by kind and start."""
    known = known_spans(text)
    found = [(kind, start, end, True) for kind, start, end in known]
    taken = sorted((start, end) for _, start, end in known)
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    for begin, stop in stretches(text):
        for kind, start, end in best_spans(text[begin:stop], weights):
            start, end = start + begin, end + begin
            before = bisect_left(starts, end)
            if not before or reach[before - 1] <= start:
                found.append((kind, start, end, False))
    return [{"kind": KINDS[k], "start": a, "end": b, "known": c} for k, a, b, c in sorted(found)]


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """All personal data in ``docs`` (doc_id, text): doc_id and spans, one row per input row.

    A span has its kind, start and end in code points, and whether a known format gave it.
    Null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_())])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            spans = [all_spans(t or "", shared.value) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, spans {SPANS}")


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the known formats, their digest, and all spans."""
    docs = table_of(spark, tables_dir, "documents")
    found = find_personal_data(docs, fit(docs))
    known = F.filter("spans", lambda s: s["known"])

    def count(kind: str) -> Column:
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(as_text(known), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )
