"""Session helpers.

Jobs never change session settings; they only read them. :func:`local_session` is
for tests and local runs, where the caller owns the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "ledgerline",
) -> SparkSession:
    """A local session tuned for small tables: few shuffle partitions, adaptive
    execution on, UTC session time, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any.

    It comes from ``SparkContext.setCheckpointDir`` or the ``spark.checkpoint.dir``
    setting; jobs use it to cut long lineages of iterative plans.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, or a clear error when the session names none."""
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError(
            "this job cuts its lineage with DataFrame.checkpoint(); set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return found


def cut_lineage(df):
    """Materialise an intermediate result of an iterative job in the checkpoint folder.

    Losing an executor later then neither replays the earlier rounds nor changes how rows
    were dealt to partitions. Fails when the session names no folder.
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """The rows of ``df``, written to a table of their own in the checkpoint folder.

    Like :func:`cut_lineage`, but the optimiser starts afresh: a checkpoint keeps what it knows
    of every column, which makes the plans of jobs with many derived columns grow from pass to pass.
    The rows are read in the session ``reader``. For those of a streaming micro-batch it should be the
    caller's: the stream's own session runs without adaptive execution, so every shuffle keeps all its tasks.
    """
    path = f"{require_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)
