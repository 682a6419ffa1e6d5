"""Keyed feature tables on plain catalog tables.

A feature table is a catalog table whose primary key and description live in
its table properties and comment. Writes merge by key: rows of matching keys
are replaced, new keys are added and all other rows are kept. A batch with a
NULL or repeated key is rejected before anything is written.

A table may be partitioned by a hash bucket of its key. A merge then rewrites
only the buckets the batch touches (dynamic partition overwrite), which keeps
frequent small merges, such as those of a stream, cheap on large tables.

Merges take one writer at a time. The merged rows are written to new folders, then the
table is switched to them, so an interrupted merge loses no row and can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.sources.catalog import partition_values, replace_rows, table_exists

KEYS_PROPERTY = "feature.primary_keys"
BUCKETS_PROPERTY = "feature.key_buckets"
BUCKETED_BY_PROPERTY = "feature.bucketed_by"
BUCKET_COLUMN = "_key_bucket"


@dataclass(frozen=True)
class FeatureTable:
    """Handle on a declared feature table."""

    name: str
    primary_keys: tuple[str, ...]
    description: str = ""
    key_buckets: int = 0
    #: Columns whose hash is the bucket; the primary keys unless given.
    bucketed_by: tuple[str, ...] = ()

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Rows of the table with their bucket."""
        return df.withColumn(BUCKET_COLUMN, key_bucket(self.bucketed_by or self.primary_keys, self.key_buckets))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows, without the bucket column of a bucketed layout."""
        df = spark.table(self.name)
        return df.drop(BUCKET_COLUMN) if self.key_buckets else df


def key_bucket(keys: Sequence[str], buckets: int):
    """Bucket of a key: a stable hash modulo the bucket count."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def create_feature_table(
    spark: SparkSession,
    name: str,
    primary_keys: str | Sequence[str],
    schema: T.StructType,
    description: str = "",
    key_buckets: int = 0,
    bucketed_by: Sequence[str] = (),
) -> FeatureTable:
    """Declare an empty feature table with a schema, primary key and description.

    Re-declaring an existing table with the same keys returns a handle to it.
    """
    keys = (primary_keys,) if isinstance(primary_keys, str) else tuple(primary_keys)
    missing = [k for k in keys if k not in schema.fieldNames()]
    if missing:
        raise ValueError(f"primary keys not in schema: {missing}")
    if table_exists(spark, name):
        existing = describe_keys(spark, name)
        if tuple(existing) != keys:
            raise ValueError(f"{name} exists with primary keys {existing}")
        return get_feature_table(spark, name)
    fields = list(schema.fields)
    partition = ""
    if key_buckets:
        fields.append(T.StructField(BUCKET_COLUMN, T.IntegerType()))
        partition = f" PARTITIONED BY ({BUCKET_COLUMN})"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    comment = description.replace("'", "\\'")
    props = f"'{KEYS_PROPERTY}' = '{','.join(keys)}', '{BUCKETS_PROPERTY}' = '{key_buckets}'"
    props += f", '{BUCKETED_BY_PROPERTY}' = '{','.join(bucketed_by)}'"
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING parquet{partition} "
        f"COMMENT '{comment}' TBLPROPERTIES ({props})"
    )
    return FeatureTable(name, keys, description, key_buckets, tuple(bucketed_by))


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r["key"]: r["value"] for r in rows}


def describe_keys(spark: SparkSession, name: str) -> list[str]:
    """The primary key columns recorded for a feature table."""
    value = _properties(spark, name).get(KEYS_PROPERTY)
    if value is None:
        raise ValueError(f"{name} is not a feature table: no primary key recorded")
    return value.split(",")


def get_feature_table(spark: SparkSession, name: str) -> FeatureTable:
    """A handle on an existing feature table, with its keys read back."""
    props = _properties(spark, name)
    keys = tuple(describe_keys(spark, name))
    comment = spark.catalog.getTable(name).description or ""
    bucketed_by = tuple(filter(None, props.get(BUCKETED_BY_PROPERTY, "").split(",")))
    return FeatureTable(name, keys, comment, int(props.get(BUCKETS_PROPERTY, "0")), bucketed_by)


def describe_feature_table(spark: SparkSession, name: str) -> DataFrame:
    """One row per column in table order: position, name, type, key flag."""
    keys = set(describe_keys(spark, name))
    schema = spark.table(name).schema
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.name in keys)
        for i, f in enumerate(x for x in schema.fields if x.name != BUCKET_COLUMN)
    ]
    out = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("is_primary_key", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, out)


def check_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise if any key is NULL or repeated; one aggregation pass."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) | null_key)
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(f"batch rejected: NULL or repeated key {bad[0].asDict()}")


def prefer_batch(current: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows of ``batch`` and those of ``current`` whose key it lacks; each side is read once."""
    rest = [c for c in current.columns if c not in keys]
    old = current.select(*keys, F.struct(*rest).alias("_old"))
    new = batch.select(*keys, F.struct(*rest).alias("_new"))
    merged = old.join(new, list(keys), "full_outer").select(*keys, F.coalesce("_new", "_old").alias("_row"))
    return merged.select(*keys, "_row.*").select(*current.columns)


def upsert(
    spark: SparkSession,
    table: FeatureTable,
    df: DataFrame,
    compute: Callable[[DataFrame], DataFrame] | None = None,
    mode: str = "merge",
) -> None:
    """Run ``compute`` over ``df`` and merge the result into ``table`` by key.

    ``mode="merge"`` replaces matching keys, adds new ones and keeps the rest;
    ``mode="overwrite"`` replaces the whole content. A batch with a NULL or
    repeated key raises and leaves the table unchanged. The batch is computed
    once: keys are checked on the staged result of the merge.
    """
    batch = df.transform(compute) if compute is not None else df
    keys = list(table.primary_keys)
    target_cols = table.read(spark).columns
    extra = [c for c in batch.columns if c not in target_cols]
    if extra:
        raise ValueError(f"columns not in {table.name}: {extra}")
    batch = batch.select(*target_cols)
    if mode == "overwrite":
        merged = batch
    elif mode == "merge":
        current = spark.table(table.name)
        if table.key_buckets:
            batch = table.with_bucket(batch)
            touched = batch.select(BUCKET_COLUMN).distinct()
            current = current.join(touched, BUCKET_COLUMN, "left_semi")
        else:
            current = current.select(*target_cols)
        merged = prefer_batch(current, batch, keys)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    if table.key_buckets and BUCKET_COLUMN not in merged.columns:
        merged = table.with_bucket(merged)
    emptied = partition_values(spark, table.name) if table.key_buckets and mode == "overwrite" else []
    # The new rows hold every batch row, so a NULL or repeated batch key
    # shows up there; it is rejected before the table is touched.
    replace_rows(spark, merged, table.name, lambda rows: check_keys(rows, keys), emptied)


def upsert_latest(
    spark: SparkSession, table: FeatureTable, batch: DataFrame, order: Sequence[str]
) -> None:
    """Merge ``batch`` into ``table`` keeping, per key, the row with the greatest ``order``.

    Unlike :func:`upsert`, an incoming row that is older than the stored row
    of its key is ignored, so replaying a batch, or receiving records out of
    order, never moves a key backwards. The batch may hold several rows per
    key; NULL keys are dropped. With a bucketed table only the buckets the
    batch touches are read and rewritten.
    """
    from churnlake.operators.latest import latest_per_key

    keys = list(table.primary_keys)
    if len(keys) != 1:
        raise ValueError("upsert_latest needs a single key column")
    key = keys[0]
    target_cols = table.read(spark).columns
    incoming = batch.select(*target_cols).where(F.col(key).isNotNull())
    current = spark.table(table.name)
    if table.key_buckets:
        incoming = table.with_bucket(incoming)
        touched = incoming.select(BUCKET_COLUMN).distinct()
        current = current.join(touched, BUCKET_COLUMN, "left_semi")
        candidates = current.unionByName(incoming)
        rest = [c for c in target_cols if c != key and c not in order]
        packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
        merged = (
            candidates.groupBy(BUCKET_COLUMN, key)
            .agg(F.max(packed).alias("_rec"))
            .select(key, "_rec.*", BUCKET_COLUMN)
        )
        # Small buckets share a task, large ones are split.
        merged = merged.hint("rebalance", BUCKET_COLUMN)
    else:
        candidates = current.select(*target_cols).unionByName(incoming)
        merged = latest_per_key(candidates, key, list(order))
    replace_rows(spark, merged, table.name)
