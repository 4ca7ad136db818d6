"""Capacity-limited allocation by ranked preference under one common priority.

Students are served in priority order and each takes the best-ranked preference
that still has a seat. Done one student at a time this is a loop over the whole
table. Because every subject ranks students the same way, the result equals the
student-proposing deferred-acceptance matching (Gale and Shapley, 1962), which can
be computed in parallel rounds:

1. every subject has a cutoff: the priority of its last held student once full,
   or none while it has free seats;
2. every student applies to the best preference whose cutoff it meets;
3. every subject keeps its ``capacity`` best applicants and moves its cutoff.

Cutoffs only ever tighten, and the rounds stop when none moves. Ranking the
applicants of a subject uses :func:`rank_within_groups` (priority buckets with
per-subject offsets) rather than a window per subject, so a subject wanted by a
third of all students is still spread over many tasks. Each round materialises
only the cutoff table, one row per subject.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.relational import rank_within_groups
from ledgerline.session import cut_lineage


@dataclass
class Allocation:
    """Outcome of :func:`allocate_by_priority`.

    ``choices``: one row per student: ``student, priority, subject, preference``
    (null when unallotted) and ``allotted``. ``seats``: ``subject, capacity,
    allotted, cutoff``, where ``cutoff`` is the priority of the last seat holder of
    a full subject (null while seats are left).
    """

    choices: DataFrame
    seats: DataFrame


def allocate_by_priority(
    students: DataFrame,
    preferences: DataFrame,
    capacity: DataFrame,
    bucket_width: int | None = None,
) -> Allocation:
    """Allocate seats.

    ``students``: ``student, priority`` with a unique integer priority (1 is served
    first). ``preferences``: ``student, subject, rank`` (1 is best; equal ranks are
    tried in ascending subject). ``capacity``: ``subject, capacity``.

    ``bucket_width`` is the priority range ranked inside one task (default: the
    student count over 1024, at least 4096).

    Rounds go on until no cutoff moves. That always ends, since a cutoff only tightens.
    """
    prefs = (
        preferences.join(students.select("student", "priority"), "student")
        .join(capacity.where(F.col("capacity") > 0).select("subject", "capacity"), "subject")
        .select("student", "priority", "subject", "rank", "capacity")
    )
    prefs = cut_lineage(prefs)
    if bucket_width is None:
        students_n = students.agg(F.max("priority")).first()[0] or 0
        bucket_width = max(4096, students_n // 1024 + 1)
    cutoffs = cut_lineage(capacity.select("subject", F.lit(None).cast("long").alias("cutoff")))
    held = None
    while True:
        eligible = prefs.join(cutoffs, "subject", "left").where(
            F.col("cutoff").isNull() | (F.col("priority") <= F.col("cutoff"))
        )
        choice = eligible.groupBy("student", "priority").agg(
            F.min(F.struct("rank", "subject", "capacity")).alias("c")
        ).select("student", "priority", "c.rank", "c.subject", "c.capacity")
        ranked = rank_within_groups(choice, "subject", "priority", bucket_width, "seat")
        # only the cutoff table (one row per subject) is materialised per round,
        # with a flag for each cutoff that moved
        new_cutoffs = cut_lineage(
            capacity.select("subject", "capacity")
            .join(
                ranked.where(F.col("seat") == F.col("capacity")).select(
                    "subject", F.col("priority").alias("cutoff")
                ),
                "subject",
                "left",
            )
            .join(cutoffs.select("subject", F.col("cutoff").alias("__old")), "subject", "left")
            .select("subject", "cutoff", (~F.col("cutoff").eqNullSafe(F.col("__old"))).alias("moved"))
        )
        moved = new_cutoffs.where("moved").limit(1).count()
        cutoffs = new_cutoffs.select("subject", "cutoff")
        held = ranked.where(F.col("seat") <= F.col("capacity"))
        if moved == 0:
            break

    choices = students.select("student", "priority").join(
        held.select("student", "subject", F.col("rank").alias("preference")), "student", "left"
    ).withColumn("allotted", F.col("subject").isNotNull())
    seats = (
        capacity.join(
            held.groupBy("subject").agg(F.count(F.lit(1)).alias("allotted")), "subject", "left"
        )
        .join(cutoffs, "subject", "left")
        .select(
            "subject",
            "capacity",
            F.coalesce("allotted", F.lit(0)).cast("long").alias("allotted"),
            "cutoff",
        )
    )
    return Allocation(choices=choices, seats=seats)
