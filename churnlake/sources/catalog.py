"""Catalog tables: DDL, scans and overwriting writes.

Table names resolve case-insensitively, as the Spark catalog does by default.
The storage format is a parameter (Parquet unless told otherwise).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from churnlake.session import fresh_location
from churnlake.sources.storage import delete_folder

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain table or database name: {name!r}")
    return name


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist.

    Without a ``location`` its tables go to a new folder under the shared root, so
    they never meet files that an earlier session or another job left behind.
    """
    _check_name(name)
    if not spark.catalog.databaseExists(name):
        location = (location or fresh_location(spark, "databases")).replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def own_database(name: str | None) -> str:
    """``name``, or a database name that no other run uses."""
    return name or f"churn_{uuid.uuid4().hex}"


def drop_database(spark: SparkSession, name: str, cascade: bool = False) -> None:
    """Drop a database if it exists; ``cascade`` drops its tables too."""
    _check_name(name)
    spark.sql(f"DROP DATABASE IF EXISTS {name}" + (" CASCADE" if cascade else ""))


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {_check_name(name)}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(_check_name(name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name, in any letter case."""
    return spark.table(_check_name(name))


def table_overwrite(df: DataFrame, name: str, format: str = "parquet") -> None:
    """Create a table from ``df`` or replace all of its rows and schema."""
    df.write.mode("overwrite").format(format).saveAsTable(_check_name(name))


#: Where this process last wrote a table's rows, by table and partition, and what each
#: table's last write replaced. Only such folders are ever deleted.
_written: dict[tuple[str, str], str] = {}
_replaced: dict[str, list[str]] = {}


def replace_rows(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    validate: Callable[[DataFrame], None] | None = None,
    partitions: Iterable[int] = (),
) -> None:
    """Replace the rows of an existing table, keeping its definition.

    The new rows are written once, to a new folder, and may still read the old ones.
    ``validate`` can inspect them and raise to reject them. Then the table's location is
    switched to that folder. A stop before the switch leaves the table as it was, a
    stop after it leaves the new rows. In a partitioned table the partitions present in
    ``df`` are switched, one after the other. Of the others, those in ``partitions`` are
    emptied and the rest stays. A stop in between leaves each partition either old or new, and writing the
    same rows again completes the change.

    Folders that a write replaces are deleted at the table's next write by the same
    process, so that queries already running can finish. Those of other processes stay.
    """
    _check_name(name)
    columns = spark.table(name).columns
    partitioned = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    place = fresh_location(spark, "tables")
    df.select(*columns).write.partitionBy(*partitioned).parquet(place)
    schema = spark.table(name).schema
    if validate is not None:
        validate(spark.read.schema(schema).parquet(place))
    for folder in _replaced.pop(name, []):
        delete_folder(spark, folder)

    def remember(partition: str, folder: str) -> None:
        if (name, partition) in _written:
            _replaced.setdefault(name, []).append(_written[name, partition])
        _written[name, partition] = folder

    def at(folder: str) -> str:
        return "LOCATION '" + folder.replace("'", "\\'") + "'"

    if not partitioned:
        spark.sql(f"ALTER TABLE {name} SET {at(place)}")
        remember("", place)
        return
    (column,) = partitioned
    values = {r[0] for r in spark.read.schema(schema).parquet(place).select(column).distinct().collect()}
    folders = {v: f"{place}/{column}={v}" for v in sorted(values)}
    known = set(partition_values(spark, name))
    for value in sorted((set(partitions) & known) - values):
        folders[value] = f"{place}/empty-{value}"
        spark.createDataFrame([], schema).drop(column).write.parquet(folders[value])
    added = [f"PARTITION ({column} = {v}) {at(f)}" for v, f in folders.items() if v not in known]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(added)}")
    for value, folder in folders.items():
        if value in known:
            spark.sql(f"ALTER TABLE {name} PARTITION ({column} = {value}) SET {at(folder)}")
        remember(str(value), folder)


def partition_values(spark: SparkSession, name: str) -> list[int]:
    """Values of a table's only partition column, a number."""
    return [int(p.partition("=")[2]) for (p,) in spark.sql(f"SHOW PARTITIONS {_check_name(name)}").collect()]
