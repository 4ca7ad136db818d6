import os
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from training_samples import documents, empty, texts

from corpus_pipeline import known_language, packed
from ledgerline.llm.mixing import curriculum, mixed_documents
from ledgerline.llm.packing import pack
from ledgerline.llm.token_counts import count_tokens, stored_counts
from ledgerline.llm.tokenizers_io import default_tokenizer, encoder, read_tokenizer

SPECIAL = "before<|endoftext|>after  \n\n  it's 12345 end  "


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def test_encoder_agrees_with_the_library(library):
    encode = encoder(read_tokenizer(default_tokenizer()))
    for text in [*texts().values(), SPECIAL]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert encode(text or "").tolist() == ids


def test_long_white_space_gives_the_ids_of_the_library(library):
    encode = encoder(read_tokenizer(default_tokenizer()))
    for text in ["\n" * 2_000_000, "a" + " " * 1_500_000 + "b"]:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_counts_come_from_the_cache_once_stored(spark, scratch_dir, library):
    cache = os.path.join(scratch_dir, f"counts-{uuid.uuid4().hex}")
    docs = documents(spark, [(60, SPECIAL, "s", 0.0, 0), (60, SPECIAL, "s", 0.0, 0)])
    for _ in range(2):
        rows = count_tokens(docs, default_tokenizer(), cache).collect()
        assert len(rows) == docs.count()
        plain = texts() | {60: SPECIAL}
        for r in rows:
            text = plain[r["doc_id"]] or ""
            assert r["n_bytes"] == len(text.encode())
            assert r["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        # The second run finds every text and adds nothing.
        assert stored_counts(spark, cache).count() == len({t or "" for t in plain.values()})


def test_packing_places_every_token_once_without_padding(spark, library):
    rows = sorted(pack(documents(spark), default_tokenizer()).collect(), key=lambda r: (r["doc_id"], r["start"]))
    ids = {}
    for r in rows:
        piece = np.frombuffer(r["ids"], "<u4")
        assert len(piece) == r["length"]
        assert r["start"] == len(ids.setdefault(r["doc_id"], []))
        ids[r["doc_id"]] += piece.tolist()
    expected = {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts().items()}
    assert ids == expected
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sequences.values())


def test_sequences_follow_the_order_of_the_stored_mix(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"mix-{uuid.uuid4().hex}")
    # Later files are larger, and Spark reads the largest first.
    rows = [(i, " ".join(f"{i}x{k}" for k in range(20 + 40 * i))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(path)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        pieces = packed(spark, spark.read.parquet(path), "").collect()
    finally:
        spark.conf.set(name, before)
    blocks = [b for _, b in sorted({(r["doc_id"], r["sequence_id"] >> 40) for r in pieces})]
    assert len(blocks) == len(rows) and len(set(blocks)) > 1
    assert blocks == sorted(blocks)


def expected_targets(sizes: dict, share: float = 1.5) -> dict:
    """Targets by handing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        rest = [s for s in names if s not in full]
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / sum(weight[r] for r in rest) for s in names}
        over = {s for s in rest if target[s] > 2 * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_reaches_its_targets(spark):
    docs = documents(spark)
    rows = curriculum(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count()
    place = dict(docs.select("doc_id", F.shiftrightunsigned(F.xxhash64("doc_id"), 1)).collect())
    sizes, taken = {}, {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        assert all(0 <= p["position"] <= 1 for p in r["passes"])
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    for source, target in expected_targets(sizes).items():
        # Whole documents in order, up to the total that is nearest to the target.
        own = sorted((r for r in rows if r["source"] == source), key=lambda r: place[r["doc_id"]])
        totals = np.cumsum([0, *[r["size"] for r in own], *[r["size"] for r in own]])
        assert abs(taken[source] - target) <= np.abs(totals - target).min() + 1e-6
        assert taken[source] in totals
    assert rows == curriculum(docs).join(docs.select("doc_id", "source"), "doc_id").collect()


def test_mixed_documents_hold_the_words_taken(spark):
    docs = documents(spark)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert {r["text"] for r in found} <= set(texts().values())
    words = sum(len(r["text"].split()) for r in found)
    assert words == curriculum(docs).groupBy().sum("taken").first()[0]


def test_rows_that_share_or_lack_an_id_keep_their_part_in_the_mix(spark):
    rows = [(None, f"no id {i} " * (i + 3), "a") for i in range(6)] + [(7, f"shared {i} " * (i + 2), "a") for i in range(4)]
    rows += [(8, "one row three times", "a")] * 3 + [(9, None, "a"), (None, "no source", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # Each source gives all it has exactly twice.
    found = Counter(map(tuple, mixed_documents(docs, share=2.0).collect()))
    assert found == Counter(2 * [r for r in rows if r[1]])


def test_empty_tables(spark, scratch_dir):
    none = empty(spark)
    cache = os.path.join(scratch_dir, f"counts-{uuid.uuid4().hex}")
    for rows in (pack(none, default_tokenizer()), curriculum(none), count_tokens(none, default_tokenizer(), cache)):
        assert rows.count() == 0


def test_documents_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert known_language(spark, docs, "").count() == 2
