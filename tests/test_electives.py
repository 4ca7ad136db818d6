"""Seat allocation and change requests against small sequential models."""

import os
import random

import pytest
from pyspark.sql import functions as F

from table_folders import tables_dir
from ledgerline.operators.allocation import allocate_by_priority
from ledgerline.plans import electives


def sequential_allocation(students, prefs, subjects, max_rank=5):
    """Serve students one at a time in priority order (the loop the job replaces)."""
    seats = {s: r for s, r in subjects}
    known = set(seats)
    wishes = {}
    for st, sub, rank in set(prefs):
        if rank is not None and 1 <= rank <= max_rank and sub in known:
            wishes.setdefault(st, []).append((rank, sub))
    order = sorted(students, key=lambda s: (s[1] is None, -(s[1] or 0), s[0]))
    out = {}
    for st, _ in order:
        got = (None, None)
        for rank, sub in sorted(wishes.get(st, [])):
            if seats[sub] > 0:
                seats[sub] -= 1
                got = (sub, rank)
                break
        out[st] = got
    return out


def sequential_waitlist(students, prefs, subjects, max_rank=5):
    """Serve students one at a time, then explain each unallotted student's
    preferences: the position of the last student each full subject admitted."""
    seats = {s: r for s, r in subjects}
    wishes = {}
    for st, sub, rank in set(prefs):
        if rank is not None and 1 <= rank <= max_rank:
            wishes.setdefault(st, []).append((rank, sub))
    order = sorted(students, key=lambda s: (s[1] is None, -(s[1] or 0), s[0]))
    last, unallotted = {}, []
    for pos, (st, _) in enumerate(order, start=1):
        for rank, sub in sorted(wishes.get(st, [])):
            if sub in seats and seats[sub] > 0:
                seats[sub] -= 1
                if seats[sub] == 0:
                    last[sub] = pos
                break
        else:
            unallotted.append((st, pos))
    out = set()
    for st, pos in unallotted:
        if not wishes.get(st):
            out.add((st, pos, None, None, None, "no_preferences"))
        for rank, sub in wishes.get(st, []):
            if sub not in seats:
                out.add((st, pos, rank, sub, None, "unknown_subject"))
            elif sub not in last:
                out.add((st, pos, rank, sub, None, "no_seats"))
            else:
                assert last[sub] < pos
                out.add((st, pos, rank, sub, last[sub], "outranked"))
    return out


def given_tables(spark, students, prefs, subjects):
    return {
        "students": spark.createDataFrame(
            [(s, "n", g, "b", "c") for s, g in students],
            "student_id string, student_name string, gpa double, branch string, section string",
        ),
        "student_prefs": spark.createDataFrame(
            prefs, "student_id string, subject_id string, preference int"
        ),
        "subjects": spark.createDataFrame(
            [(s, "x", r, r) for s, r in subjects],
            "subject_id string, subject_name string, max_seats int, remaining_seats int",
        ),
    }


def waitlist_rows(df):
    return {
        (r.student_id, r.priority, r.preference, r.subject_id, r.cutoff_priority, r.reason)
        for r in df.collect()
    }


def run_job(spark, students, prefs, subjects):
    given = {
        "students": spark.createDataFrame(
            [(s, "n", g, "b", "c") for s, g in students],
            "student_id string, student_name string, gpa double, branch string, section string",
        ),
        "student_prefs": spark.createDataFrame(
            prefs, "student_id string, subject_id string, preference int"
        ),
        "subjects": spark.createDataFrame(
            [(s, "x", r, r) for s, r in subjects],
            "subject_id string, subject_name string, max_seats int, remaining_seats int",
        ),
    }
    rows = electives.allocate_by_preference(spark, given).collect()
    return {r.student_id: (r.subject_id, r.preference) for r in rows}


def test_contract_example(spark):
    # one seat each in X and Y; a wants X; b wants X then Y; c wants Y
    students = [("a", 9.0), ("b", 8.0), ("c", 7.0)]
    prefs = [("a", "X", 1), ("b", "X", 1), ("b", "Y", 2), ("c", "Y", 1)]
    got = run_job(spark, students, prefs, [("X", 1), ("Y", 1)])
    assert got == {"a": ("X", 1), "b": ("Y", 2), "c": (None, None)}


@pytest.mark.parametrize("seed", range(6))
def test_random_matches_sequential(spark, seed):
    rng = random.Random(seed)
    subjects = [(f"S{i}", rng.randint(0, 4)) for i in range(5)]
    students = [
        (f"st{i:03d}", None if rng.random() < 0.1 else rng.randint(0, 20) / 2) for i in range(40)
    ]
    prefs = []
    for st, _ in students:
        for rank in range(1, rng.randint(0, 7)):
            prefs.append((st, rng.choice([s for s, _ in subjects] + ["UNKNOWN"]), rank))
        if prefs and rng.random() < 0.2:
            prefs.append(prefs[-1])  # an exact repeat
    got = run_job(spark, students, prefs, subjects)
    assert got == sequential_allocation(students, prefs, subjects)


def test_whole_table_matches_sequential(spark):
    where = tables_dir("sf0.01")
    students = [(r.student_id, r.gpa) for r in spark.read.parquet(f"{where}/students.parquet").collect()]
    prefs = [tuple(r) for r in spark.read.parquet(f"{where}/student_prefs.parquet").collect()]
    subjects = [
        (r.subject_id, r.remaining_seats)
        for r in spark.read.parquet(f"{where}/subjects.parquet").collect()
    ]
    rows = electives.allocate_by_preference(spark, where).collect()
    got = {r.student_id: (r.subject_id, r.preference) for r in rows}
    assert got == sequential_allocation(students, prefs, subjects)
    report = {r.subject_id: r for r in electives.subject_fill_report(spark, where).collect()}
    for sub, seats in subjects:
        assert report[sub].allotted <= max(seats, 0)
    waitlist = waitlist_rows(electives.subject_waitlist(spark, where))
    assert waitlist == sequential_waitlist(students, prefs, subjects)


def test_waitlist_example(spark):
    # X has one seat, Y none; d ranks only an unknown subject; e lists nothing
    students = [("a", 9.0), ("b", 8.0), ("c", 7.0), ("d", 6.0), ("e", None)]
    prefs = [("a", "X", 1), ("b", "X", 1), ("b", "Y", 2), ("c", "Y", 1), ("d", "Z", 1)]
    given = given_tables(spark, students, prefs, [("X", 1), ("Y", 0)])
    got = waitlist_rows(electives.subject_waitlist(spark, given))
    assert got == {
        ("b", 2, 1, "X", 1, "outranked"),
        ("b", 2, 2, "Y", None, "no_seats"),
        ("c", 3, 1, "Y", None, "no_seats"),
        ("d", 4, 1, "Z", None, "unknown_subject"),
        ("e", 5, None, None, None, "no_preferences"),
    }
    gpas = {
        (r.student_id, r.subject_id): r.cutoff_gpa
        for r in electives.subject_waitlist(spark, given).collect()
    }
    assert gpas[("b", "X")] == 9.0 and gpas[("b", "Y")] is None


@pytest.mark.parametrize("seed", range(3))
def test_random_waitlist_matches_sequential(spark, seed):
    rng = random.Random(100 + seed)
    subjects = [(f"S{i}", rng.randint(0, 3)) for i in range(4)]
    students = [
        (f"st{i:03d}", None if rng.random() < 0.1 else rng.randint(0, 20) / 2) for i in range(30)
    ]
    prefs = []
    for st, _ in students:
        for rank in range(1, rng.randint(0, 7)):
            prefs.append((st, rng.choice([s for s, _ in subjects] + ["UNKNOWN"]), rank))
    given = given_tables(spark, students, prefs, subjects)
    got = waitlist_rows(electives.subject_waitlist(spark, given))
    assert got == sequential_waitlist(students, prefs, subjects)


def sequential_history(requests):
    hist = {}
    for _, st, sub in sorted(requests):
        if sub is None:
            continue
        rows = hist.setdefault(st, [])
        if rows and rows[-1] == sub:
            continue
        rows.append(sub)
    return {
        (st, v + 1, sub, int(v == len(rows) - 1))
        for st, rows in hist.items()
        for v, sub in enumerate(rows)
    }


def test_change_requests_example(spark):
    reqs = [(1, "s", "X"), (2, "s", "X"), (3, "s", "Y"), (4, "s", "Y"), (5, "s", "X"), (6, "t", None)]
    df = spark.createDataFrame(
        [(q, st, sub, None) for q, st, sub in reqs],
        "seq long, student_id string, subject_id string, requested_at timestamp_ntz",
    )
    got = {tuple(r) for r in electives.apply_change_requests(spark, {"subject_requests": df}).collect()}
    assert got == {("s", 1, "X", 0), ("s", 2, "Y", 0), ("s", 3, "X", 1)}


def test_change_requests_whole_table(spark):
    where = tables_dir("odd")
    raw = spark.read.parquet(f"{where}/subject_requests.parquet")
    reqs = [(r.seq, r.student_id, r.subject_id) for r in raw.collect()]
    got = {tuple(r) for r in electives.apply_change_requests(spark, where).collect()}
    assert got == sequential_history(reqs)


def test_allocate_then_changes_starts_from_allotments(spark):
    where = tables_dir("sf0.001")
    alloc = {
        r.student_id: r.subject_id
        for r in electives.allocate_by_preference(spark, where).where(F.col("allotted")).collect()
    }
    raw = spark.read.parquet(f"{where}/subject_requests.parquet")
    reqs = [(-1, st, sub) for st, sub in alloc.items()]
    reqs += [(r.seq, r.student_id, r.subject_id) for r in raw.collect()]
    got = {tuple(r) for r in electives.allocate_then_apply_changes(spark, where).collect()}
    assert got == sequential_history(reqs)


def test_long_chain_of_displacements_settles(spark):
    """Each student pushes the next one out of a subject with one seat."""
    n = 16
    students = [(i, i) for i in range(1, n + 1)]
    wishes = [(i, f"S{i - 1}", 1) for i in range(2, n + 1)] + [(i, f"S{i}", 2) for i in range(1, n + 1)]
    result = allocate_by_priority(
        spark.createDataFrame(students, "student long, priority long"),
        spark.createDataFrame(wishes, "student long, subject string, rank int"),
        spark.createDataFrame([(f"S{i}", 1) for i in range(1, n + 1)], "subject string, capacity int"),
    )
    assert {r["student"]: r["subject"] for r in result.choices.collect()} == {i: f"S{i}" for i in range(1, n + 1)}


def test_assignment_history_is_stored_whole(spark, scratch_dir):
    out = os.path.join(scratch_dir, "history")
    history = electives.apply_change_requests(spark, tables_dir("odd"))
    electives.write_assignment_history(history, out)
    stored = spark.read.parquet(os.path.join(out, "assignment_history"))
    assert sorted(stored.collect()) == sorted(history.collect())
    with pytest.raises(FileExistsError):
        electives.write_assignment_history(history, out)
