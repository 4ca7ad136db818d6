"""Sets of tables that appear together or not at all."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

LOADING = ".loading-"


def _folder(spark: SparkSession, name: str):
    """A folder's path and its file system, whichever of Hadoop's it is."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def publish(tables: Mapping[str, DataFrame], out_dir: str) -> None:
    """Write all tables to a folder of their own and give it its name at the end, so that
    ``out_dir`` holds all of them or does not exist. A failed load can simply be run again."""
    spark = next(iter(tables.values())).sparkSession
    target, files = _folder(spark, out_dir)
    if files.exists(target):
        raise FileExistsError(out_dir)
    loading = f"{out_dir.rstrip('/')}{LOADING}{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{loading}/{name}")
    if not files.rename(_folder(spark, loading)[0], target):
        raise OSError(f"cannot rename {loading} to {out_dir}")


def published(spark: SparkSession, parent: str) -> list[str]:
    """The names of the sets published inside the folder ``parent``, in ascending order."""
    path, files = _folder(spark, parent)
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return sorted(n for n in names if LOADING not in n)
