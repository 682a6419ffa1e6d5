"""File sources: the raw tables of a data folder, and CSV."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlake.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet each)."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a raw table with its declared schema.

    Known tables use the schema of :mod:`churnlake.sources.schemas`; a given
    ``schema`` overrides it. Parquet scans push filters and prune columns, so
    callers select only what they need.
    """
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header row.

    With a ``schema`` no inference pass runs, which is what production reads
    should do; without one the types are inferred from the data. Leading and
    trailing white space of values is kept unless options say otherwise, so
    blank text stays blank.
    """
    opts = {
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    opts.update(options)
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_write(df: DataFrame, path: str, **options: str) -> None:
    """Write a frame as CSV with a header, keeping white space as it is."""
    opts = {
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    opts.update(options)
    df.write.mode("overwrite").options(**opts).csv(path)
