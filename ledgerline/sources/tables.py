"""Table catalog: where the raw tables come from.

A job names the tables it needs through a :class:`Tables` object. The tables come
either from a folder holding one Parquet file (or folder) per table, or from a mapping
of already-built DataFrames, which is how tests and callers with their own sources
plug in. Parquet reads use the declared schema, so column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import TABLE_DDL, table_schema


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    ddl = TABLE_DDL.get(name)
    reader = spark.read if ddl is None else spark.read.schema(ddl)
    return reader.parquet(table_path(tables_dir, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a caller's DataFrame to the declared schema of ``name``. Columns that it
    lacks stay out, so a caller gives only those that the job reads."""
    given = {c.lower() for c in df.columns}
    fields = [f for f in table_schema(name).fields if f.name in given]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


class Tables:
    """Lazy access to named tables from a folder or from given DataFrames."""

    def __init__(self, spark: SparkSession, source: str | Mapping[str, DataFrame] | Tables):
        self.spark = spark
        if isinstance(source, Tables):
            self._dir = source._dir
            self._given = dict(source._given)
        elif isinstance(source, str):
            self._dir = source
            self._given = {}
        else:
            self._dir = None
            self._given = dict(source)
        self._cache: dict[str, DataFrame] = {}

    @property
    def location(self) -> str | None:
        return self._dir

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in self._given:
                df = self._given[name]
                self._cache[name] = conform(df, name) if name in TABLE_DDL else df
            elif self._dir is not None:
                self._cache[name] = read_table(self.spark, self._dir, name)
            else:
                raise KeyError(f"table {name!r} was not given")
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc
