import hashlib
import re
from collections import Counter

import numpy as np
from training_samples import documents, empty, prose, texts

from ledgerline.llm.components import components
from ledgerline.llm.exact_dedup import chunk_store, chunks, exact_groups, without_exact_copies
from ledgerline.llm.repeated_passages import repeats_by_row, without_repeats
from ledgerline.llm.shingle_join import linked_groups, one_of_each_group


def test_exact_groups_match_equal_texts(spark):
    plain = {i: t or "" for i, t in texts().items()}
    rows = {r["doc_id"]: r for r in exact_groups(documents(spark)).collect()}
    assert rows.keys() == plain.keys()
    for doc_id, text in plain.items():
        same = [i for i, t in plain.items() if t == text]
        assert (rows[doc_id]["keep_id"], rows[doc_id]["group_size"]) == (max(same), len(same))
        assert rows[doc_id]["kept"] == (doc_id == max(same))
    kept = without_exact_copies(documents(spark))
    assert kept.columns == documents(spark).columns
    assert kept.count() == len(set(plain.values()))


def test_one_row_stays_of_each_text_whatever_the_ids(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (3, "c"), (3, "c"), (None, "a"), (None, "d"), (None, "d"), (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, digest int")
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns
    found = sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect())
    assert found == [(0, "d"), (1, "b"), (2, "a"), (3, "c"), (5, "")]


def test_chunks_join_to_the_text_and_are_stored_once(spark):
    docs = documents(spark)
    for row in docs.select("text", chunks(docs["text"]).alias("chunks")).collect():
        assert "".join(row["chunks"]) == (row["text"] or "")
    stored = chunk_store(docs).collect()
    assert len({r["chunk"] for r in stored}) == len(stored)


def expected_repeats(plain: dict, length: int) -> dict:
    data = {i: t.encode() for i, t in plain.items()}
    seen = Counter(t[k : k + length] for t in data.values() for k in range(len(t) - length + 1))
    out = {}
    for i, t in data.items():
        gone = np.zeros(len(t) + 1, int)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = 1
        if gone.any():
            spans = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
            out[i] = (int(gone.sum()), spans, bytes(b for b, g in zip(t, gone, strict=False) if not g))
    return out


def test_repeated_strings_are_cut_out(spark):
    plain = {i: t or "" for i, t in texts().items() if i != 47}
    rows = without_repeats(documents(spark).where("doc_id != 47")).collect()
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows}
    assert found == expected_repeats(plain, 400)


def test_repeats_go_by_row_where_ids_are_shared_or_missing(spark):
    part = prose(7, 200)[:500]
    rows = [(2, part * 2), (2, "short"), (None, "a" + part), (None, None), (None, "b"), (3, prose(8, 300)), (3, prose(8, 300))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    found = sorted(tuple(r)[1:] for r in repeats_by_row(docs).collect())
    cut = expected_repeats({i: t or "" for i, (_, t) in enumerate(rows)}, 400)
    expected = []
    for i, (_, text) in enumerate(rows):
        data = (text or "").encode()
        removed, spans, kept = cut.get(i, (0, 0, data))
        expected.append((len(data), removed, spans, hashlib.sha256(kept).hexdigest()))
    assert found == sorted(expected) and len(cut) == 4


def test_repeats_at_the_exact_length_and_within_one_text(spark):
    part = prose(7, 200)[:400]
    rows = [(1, "a" + part + "b"), (2, "c" + part + "d"), (3, "e" + part[:399] + "f"), (4, part[:300] * 3)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = expected_repeats(dict(rows), 400)
    assert {1, 2, 4} == expected.keys()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected


def expected_groups(plain: dict, width: int, percent: int) -> dict:
    sets = {}
    for i, text in plain.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        grams = [tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
        sets[i] = set(grams)
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_linked_groups_match_all_pairs(spark):
    for width, percent in ((5, 80), (4, 85)):
        rows = linked_groups(documents(spark), width, percent).collect()
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
        assert found == expected_groups(texts(), width, percent)
    kept = one_of_each_group(documents(spark))
    assert kept.columns == documents(spark).columns
    assert 20 in {r["doc_id"] for r in kept.collect()}


def test_only_linked_texts_go_where_ids_are_shared_or_missing(spark):
    base, other = prose(11, 200), prose(12, 200)
    near, third = base + " more", prose(13, 200)
    rows = [(1, base), (5, near), (5, other), (None, base + " again"), (None, third), (None, third + " more")]
    rows += [(7, prose(14, 9)), (7, prose(14, 9)), (None, None), (None, "")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, row string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert len([t for i, t in found if i is None and t and t.startswith(third)]) == 1
    assert sorted((i or 0, t or "") for i, t in found if not (t or "").startswith(third)) == sorted(
        [(1, base), (5, other), (7, prose(14, 9)), (0, ""), (0, "")]
    )


def test_short_texts_and_the_same_less_some_words(spark):
    """Pairs at the threshold, whose sets have so few n-grams that each one counts."""
    for width, percent, sizes in ((5, 80, ((5, 4), (6, 5), (10, 8), (14, 12))), (4, 85, ((7, 6), (14, 12)))):
        rows = []
        for i in range(1200):
            long, short = (n + width - 1 for n in sizes[i % len(sizes)])
            words = [f"w{i}x{k}" for k in range(long)]
            rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:short]))]
        found = linked_groups(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()
        assert [r["doc_id"] for r in found if r["component_id"] != r["doc_id"] // 2 * 2] == []


def test_many_variants_of_one_text(spark):
    """A family of several blocks, whose members are linked only in part."""
    base = prose(9, 120).split(" ")
    rows = []
    for i in range(600):
        rng = np.random.default_rng(i)
        words = [w if rng.random() > 0.015 else f"w{i}" for w in base]
        rows.append((i, " ".join(words)))
    found = linked_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected_groups(dict(rows), 4, 85)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_empty_tables(spark):
    none = empty(spark)
    for rows in (exact_groups(none), without_repeats(none), linked_groups(none), one_of_each_group(none)):
        assert rows.count() == 0


def test_repeated_rows(spark):
    text = prose(5, 150)
    docs = spark.createDataFrame([(1, text), (1, text), (2, "x")], "doc_id long, text string")
    assert exact_groups(docs).where("doc_id = 1 and kept and group_size = 2").count() == 2
    assert linked_groups(docs).where("doc_id = component_id").count() == 3
    assert [r["n_removed"] for r in without_repeats(docs).collect()] == [len(text)]
