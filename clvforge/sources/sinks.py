"""Writing the published tables and the CSV fallback, and reading them back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# CSV settings that keep text exact: quotes escaped by doubling, surrounding spaces kept,
# timestamps with microseconds and offset, and records allowed to span lines.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def table_location(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def write_table(df: DataFrame, target: str, name: str, fmt: str = "parquet") -> None:
    """Replace table ``name`` under ``target``.

    ``fmt`` is a file format written to ``target/name``, or ``"table"`` to save a catalog
    table ``target.name``. Overwrite removes every file an earlier or stopped run left.
    """
    writer = df.write.mode("overwrite")
    if fmt == "table":
        writer.saveAsTable(f"{target}.{name}")
    else:
        writer.format(fmt).save(table_location(target, name))


def read_table(spark: SparkSession, target: str, name: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "table":
        return spark.table(f"{target}.{name}")
    return spark.read.format(fmt).load(table_location(target, name))


def write_csv(df: DataFrame, location: str, name: str) -> None:
    """Write ``df`` as CSV with a header row to ``location/name``, replacing it."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(table_location(location, name))


def read_csv(spark: SparkSession, location: str, name: str, schema) -> DataFrame:
    """Read a CSV output back with a declared schema, so '007' stays text."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(table_location(location, name))


def is_missing_path(exc: Exception) -> bool:
    """True when a read failed only because the table or folder does not exist."""
    if not isinstance(exc, AnalysisException):
        return False
    condition = exc.getCondition() if hasattr(exc, "getCondition") else None
    return condition in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND") or "PATH_NOT_FOUND" in str(exc)
