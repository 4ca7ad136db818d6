"""Elective seats: allocation by merit and ranked preference, change requests,
and the checks and reports around them.

Seat allocation returns the per-student outcome; :func:`allocation_tables` gives
the three tables a run writes (allotments, unallotted students, subjects with
lowered remaining seats) and :func:`write_allocation` writes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import code_number
from ledgerline.operators.allocation import Allocation, allocate_by_priority
from ledgerline.operators.history import change_history
from ledgerline.operators.relational import global_row_number
from ledgerline.sources import Tables
from ledgerline.sources.snapshots import publish

MAX_RANK = 5


def _valid_preferences(t: Tables, max_rank: int = MAX_RANK) -> DataFrame:
    """Distinct preference rows with a usable rank."""
    return (
        t.student_prefs.select("student_id", "subject_id", "preference")
        .where(F.col("preference").between(1, max_rank))
        .distinct()
    )


def _priorities(t: Tables) -> DataFrame:
    """Students numbered in service order: GPA descending (missing last), then id."""
    s = t.students.select(
        "student_id",
        F.col("gpa").isNull().alias("__no_gpa"),
        (-F.col("gpa")).alias("__neg_gpa"),
    )
    return global_row_number(s, ["__no_gpa", "__neg_gpa", "student_id"], "priority").select(
        "student_id", "priority"
    )


def allocate(spark: SparkSession, tables, max_rank: int = MAX_RANK) -> Allocation:
    """Run the seat allocation and keep both of its outputs."""
    t = Tables(spark, tables)
    students = _priorities(t).withColumnRenamed("student_id", "student")
    prefs = _valid_preferences(t, max_rank).select(
        F.col("student_id").alias("student"),
        F.col("subject_id").alias("subject"),
        F.col("preference").alias("rank"),
    )
    capacity = t.subjects.select(
        F.col("subject_id").alias("subject"), F.col("remaining_seats").cast("long").alias("capacity")
    )
    return allocate_by_priority(students, prefs, capacity)


def allocate_by_preference(spark: SparkSession, tables) -> DataFrame:
    """Students in descending GPA order each take their best-ranked preference
    (ranks 1 to 5, repeated rows once, unknown subjects never) that still has a
    seat; one row per student."""
    result = allocate(spark, tables)
    return result.choices.select(
        F.col("student").alias("student_id"),
        F.col("subject").alias("subject_id"),
        F.col("preference").cast("int").alias("preference"),
        "allotted",
    )


def allocation_tables(spark: SparkSession, tables, result: Allocation | None = None) -> dict:
    """The tables an allocation run writes: allotments, unallotted students and
    subjects with remaining seats lowered."""
    t = Tables(spark, tables)
    result = result or allocate(spark, t)
    c = result.choices
    allotments = c.where("allotted").select(
        F.col("subject").alias("subject_id"), F.col("student").alias("student_id")
    )
    unallotted = c.where(~F.col("allotted")).select(F.col("student").alias("student_id"))
    used = result.seats.select(F.col("subject").alias("subject_id"), "allotted")
    subjects = t.subjects.join(used, "subject_id", "left").select(
        "subject_id",
        "subject_name",
        "max_seats",
        (F.col("remaining_seats") - F.coalesce("allotted", F.lit(0))).cast("int").alias(
            "remaining_seats"
        ),
    )
    return {"allotments": allotments, "unallotted_students": unallotted, "subjects": subjects}


def subject_waitlist(spark: SparkSession, tables, max_rank: int = MAX_RANK) -> DataFrame:
    """Why each student without a seat got none: one row per usable preference of
    every unallotted student (one row with no subject when it has none), with the
    subject's seats and the service position and GPA of the last student the
    subject admitted.

    ``reason`` is ``outranked`` (the subject filled with students served earlier),
    ``no_seats`` (the subject had no seat to give), ``unknown_subject`` or
    ``no_preferences``. Only the unallotted students' rows and one row per subject
    are joined, so nothing here grows beyond the preference table.
    """
    t = Tables(spark, tables)
    result = allocate(spark, t, max_rank)
    waiting = result.choices.where(~F.col("allotted")).select(
        F.col("student").alias("student_id"), "priority"
    )
    gpa = t.students.select("student_id", "gpa")
    subjects = result.seats.select(
        F.col("subject").alias("subject_id"),
        F.col("capacity").alias("seats"),
        F.col("cutoff").alias("cutoff_priority"),
        F.lit(True).alias("__known"),
    )
    # one row per full subject: the GPA of its last admitted student
    last_admitted = subjects.select("cutoff_priority").where(F.col("cutoff_priority").isNotNull())
    cutoff_gpa = (
        result.choices.select(F.col("student").alias("student_id"), F.col("priority").alias("cutoff_priority"))
        .join(last_admitted, "cutoff_priority", "left_semi")
        .join(gpa, "student_id")
        .select("cutoff_priority", F.col("gpa").alias("cutoff_gpa"))
    )
    prefs = _valid_preferences(t, max_rank)
    rows = (
        waiting.join(gpa, "student_id", "left")
        .join(prefs, "student_id", "left")
        .join(subjects.join(cutoff_gpa, "cutoff_priority", "left"), "subject_id", "left")
    )
    reason = (
        F.when(F.col("preference").isNull(), F.lit("no_preferences"))
        .when(F.col("__known").isNull(), F.lit("unknown_subject"))
        .when(F.coalesce(F.col("seats"), F.lit(0)) <= 0, F.lit("no_seats"))
        .when(F.col("priority") > F.col("cutoff_priority"), F.lit("outranked"))
    )
    return rows.select(
        "student_id",
        "gpa",
        F.col("priority").cast("long").alias("priority"),
        F.col("preference").cast("int").alias("preference"),
        "subject_id",
        F.col("seats").cast("long").alias("seats"),
        F.col("cutoff_priority").cast("long").alias("cutoff_priority"),
        "cutoff_gpa",
        reason.alias("reason"),
    )


def write_allocation(spark: SparkSession, tables, out_dir: str) -> None:
    """Write the allocation tables as Parquet under ``out_dir`` (new paths, so the
    inputs stay intact and a failed run can simply be rerun)."""
    for name, df in allocation_tables(spark, tables).items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))


def subject_fill_report(spark: SparkSession, tables) -> DataFrame:
    """Per subject: seats, students allotted and seats left (never below 0)."""
    t = Tables(spark, tables)
    seats = allocate(spark, t).seats.select(F.col("subject").alias("subject_id"), "allotted")
    return t.subjects.join(seats, "subject_id", "left").select(
        "subject_id",
        "max_seats",
        F.coalesce("allotted", F.lit(0)).cast("long").alias("allotted"),
        F.greatest(
            F.col("remaining_seats") - F.coalesce("allotted", F.lit(0)), F.lit(0)
        ).cast("int").alias("seats_left"),
    )


def apply_change_requests(spark: SparkSession, tables) -> DataFrame:
    """Assignment history built by applying change requests in ``seq`` order to an
    empty history."""
    r = Tables(spark, tables).subject_requests
    return change_history(r, "student_id", "subject_id", "seq").select(
        "student_id", "version", "subject_id", "is_valid"
    )


APPLY_CHANGE_REQUESTS_SQL = """
WITH r AS (SELECT student_id, subject_id, seq,
                  lag(subject_id) OVER (PARTITION BY student_id ORDER BY seq) AS prev
           FROM subject_requests WHERE subject_id IS NOT NULL),
c AS (SELECT student_id, subject_id,
             CAST(row_number() OVER (PARTITION BY student_id ORDER BY seq) AS INTEGER) AS version
      FROM r WHERE prev IS NULL OR prev <> subject_id)
SELECT student_id, version, subject_id,
       CASE WHEN version = max(version) OVER (PARTITION BY student_id) THEN 1 ELSE 0 END AS is_valid
FROM c
"""


def allocate_then_apply_changes(spark: SparkSession, tables) -> DataFrame:
    """Seat allocation followed by the change requests: every allotted student
    starts with a valid first version holding its allotted subject."""
    t = Tables(spark, tables)
    allotted = allocate(spark, t).choices.where("allotted").select(
        F.col("student").alias("student_id"),
        F.col("subject").alias("subject_id"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(0).alias("__stage"),
    )
    requests = t.subject_requests.select(
        "student_id", "subject_id", "seq", F.lit(1).alias("__stage")
    )
    seeded = allotted.unionByName(requests).withColumn("__order", F.struct("__stage", "seq"))
    return change_history(seeded, "student_id", "subject_id", "__order").select(
        "student_id", "version", "subject_id", "is_valid"
    )


def write_assignment_history(history: DataFrame, out_dir: str) -> None:
    """Store an assignment history as ``assignment_history`` in the new folder ``out_dir``,
    which appears only once the table is complete."""
    publish({"assignment_history": history}, out_dir)


def student_prefs_validation(spark: SparkSession, tables, max_rank: int = MAX_RANK) -> DataFrame:
    """Distinct preference rows with each rule they break: repeated, unknown
    student, unknown subject, rank out of 1..max_rank, or a rank given to two
    subjects by one student."""
    t = Tables(spark, tables)
    rows = t.student_prefs.groupBy("student_id", "subject_id", "preference").agg(
        F.count(F.lit(1)).alias("copies")
    )
    subjects_per_rank = (
        rows.groupBy("student_id", "preference")
        .agg(F.count_distinct("subject_id").alias("__subjects"))
    )
    known_students = t.students.select("student_id", F.lit(True).alias("__ks")).distinct()
    known_subjects = t.subjects.select("subject_id", F.lit(True).alias("__kj")).distinct()
    flagged = (
        rows.join(known_students, "student_id", "left")
        .join(known_subjects, "subject_id", "left")
        .join(subjects_per_rank, ["student_id", "preference"], "left")
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("copies") > 1, F.lit("repeated")),
            F.when(F.col("__ks").isNull(), F.lit("unknown_student")),
            F.when(F.col("__kj").isNull(), F.lit("unknown_subject")),
            F.when(
                F.col("preference").isNull() | ~F.col("preference").between(1, max_rank),
                F.lit("rank_out_of_range"),
            ),
            F.when(F.col("__subjects") > 1, F.lit("rank_taken_twice")),
        )
    )
    return flagged.select(
        "student_id", "subject_id", "preference", F.explode(problems).alias("problem")
    )


STUDENT_PREFS_VALIDATION_SQL = """
WITH r AS (SELECT student_id, subject_id, preference, count(*) AS copies
           FROM student_prefs GROUP BY ALL),
k AS (SELECT student_id, preference, count(DISTINCT subject_id) AS n FROM r GROUP BY ALL),
f AS (
  SELECT r.*, r.student_id IN (SELECT student_id FROM students) AS ks,
         r.subject_id IN (SELECT subject_id FROM subjects) AS kj, k.n
  FROM r LEFT JOIN k ON k.student_id = r.student_id AND k.preference = r.preference)
SELECT student_id, subject_id, preference, 'repeated' AS problem FROM f WHERE copies > 1
UNION ALL SELECT student_id, subject_id, preference, 'unknown_student' FROM f WHERE NOT ks
UNION ALL SELECT student_id, subject_id, preference, 'unknown_subject' FROM f WHERE NOT kj
UNION ALL SELECT student_id, subject_id, preference, 'rank_out_of_range' FROM f
  WHERE preference IS NULL OR preference NOT BETWEEN 1 AND 5
UNION ALL SELECT student_id, subject_id, preference, 'rank_taken_twice' FROM f WHERE n > 1
"""


def student_subject_names(spark: SparkSession, tables) -> DataFrame:
    """Distinct preference rows resolved to student and subject names."""
    t = Tables(spark, tables)
    prefs = t.student_prefs.select("student_id", "subject_id", "preference").distinct()
    return (
        prefs.join(t.students.select("student_id", "student_name"), "student_id")
        .join(t.subjects.select("subject_id", "subject_name"), "subject_id")
        .select("student_id", "student_name", "subject_id", "subject_name", "preference")
    )


STUDENT_SUBJECT_NAMES_SQL = """
SELECT p.student_id, s.student_name, p.subject_id, j.subject_name, p.preference
FROM (SELECT DISTINCT student_id, subject_id, preference FROM student_prefs) p
JOIN students s ON s.student_id = p.student_id
JOIN subjects j ON j.subject_id = p.subject_id
"""


def subjects_in_natural_order(spark: SparkSession, tables) -> DataFrame:
    """Subjects ordered by the number in their code (SUB2 before SUB10), codes
    without a plain number last, then by code."""
    s = Tables(spark, tables).subjects.select(
        "subject_id", "subject_name", code_number("subject_id").alias("code_number")
    ).withColumn("__no_number", F.col("code_number").isNull())
    numbered = global_row_number(s, ["__no_number", "code_number", "subject_id"], "position")
    return numbered.select(
        "subject_id", "subject_name", "code_number", F.col("position").cast("int")
    )


SUBJECTS_IN_NATURAL_ORDER_SQL = """
WITH s AS (SELECT subject_id, subject_name,
                  CASE WHEN regexp_full_match(subject_id[4:], '[0-9]+')
                       THEN TRY_CAST(subject_id[4:] AS BIGINT) END AS code_number
           FROM subjects)
SELECT subject_id, subject_name, code_number,
       CAST(row_number() OVER (ORDER BY code_number NULLS LAST, subject_id) AS INTEGER) AS position
FROM s
"""
