"""Tables made of folders, whose readers switch from one complete state to the next in one step.

``table/versions`` holds one row for each state: the folders under ``table/data`` that make it up.
A change first writes new folders and then adds its row, as a single file. Folders are never
changed or removed, so a reader can finish on an older state, and a change that was stopped leaves
nothing that anybody reads. One change at a time may run on a table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.sources.sinks import is_missing_path

VERSION_SCHEMA = "version long, cause string, parts array<struct<name: string, folder: string>>"


@dataclass(frozen=True)
class Version:
    """One state: its number, and its folders as (name, folder) in order."""

    number: int = 0
    parts: tuple[tuple[str | None, str], ...] = ()


def _versions(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(VERSION_SCHEMA).parquet(f"{table}/versions")
    except Exception as exc:
        if is_missing_path(exc):
            return spark.createDataFrame([], VERSION_SCHEMA)
        raise


def current_version(spark: SparkSession, table: str) -> Version:
    """The latest complete state, or an empty one if the table was never written."""
    row = _versions(spark, table).orderBy(F.desc("version")).first()
    return Version(row.version, tuple((p.name, p.folder) for p in row.parts)) if row else Version()


def has_change(spark: SparkSession, table: str, cause: str) -> bool:
    """Whether the change named ``cause`` is part of the table already."""
    return not _versions(spark, table).where(F.col("cause") == cause).isEmpty()


def new_folder() -> str:
    return uuid.uuid4().hex


def switch_to(spark: SparkSession, table: str, before: Version, cause: str, parts: list[tuple[str | None, str]]) -> None:
    """Make ``parts`` the state that readers see from now on."""
    row = spark.createDataFrame([(before.number + 1, cause, parts)], VERSION_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{table}/versions")
