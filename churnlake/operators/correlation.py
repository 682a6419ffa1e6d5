"""Linear and rank correlations of every pair of columns, each over the rows that have both."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from churnlake.session import shared_root

#: Ranks of a column with at most so many different values are broadcast: a few MB.
BROADCAST_VALUES = 50_000


def mean_ranks(values: DataFrame, names: Sequence[str]) -> tuple[DataFrame, dict]:
    """Ranks of each column's values, and what each pair of columns has in common.

    The first result has one row per column number and value. Its ``ranks`` hold, for each
    other column, the mean rank of the value among the rows that have that column as well.
    The second maps pairs of column numbers to their common rows and the number of
    different values that the first column has in them.

    Values are counted before they are sorted. The sort is by range, and each range
    adds up on its own from the total of the ranges before it, so no column has to fit a task.
    """
    others = range(len(names))
    cells = F.array(*[F.struct(F.lit(k).alias("column"), F.col(name).alias("value")) for k, name in enumerate(names)])
    counted = (
        values.select(*[F.col(name).isNotNull().alias(f"has{k}") for k, name in enumerate(names)], F.inline(cells))
        .where("value IS NOT NULL")
        .groupBy("column", "value")
        .agg(*[F.count_if(f"has{k}").alias(f"n{k}") for k in others])
    )
    shared_root(values.sparkSession)
    ordered = counted.orderBy("column", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("column", "range").agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in others])
    before = totals.select("column", "range", *[F.coalesce(F.sum(f"n{k}").over(earlier), F.lit(0)).alias(f"before{k}") for k in others])
    up_to = Window.partitionBy("column", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranks = [F.col(f"before{k}") + F.sum(f"n{k}").over(up_to) - (F.col(f"n{k}") - 1) / 2 for k in others]
    # One row per column and range: small whatever the number of values.
    ranked = ordered.join(F.broadcast(before), ["column", "range"]).select("column", "value", F.array(*ranks).alias("ranks"))
    common = {}
    sums = [F.struct(F.sum(f"n{k}"), F.count_if(F.col(f"n{k}") > 0)).alias(f"c{k}") for k in others]
    for row in ordered.groupBy("column").agg(*sums).collect():
        common |= {(row.column, k): tuple(row[f"c{k}"]) for k in others}
    return ranked.checkpoint(), common


def rank_correlations(values: DataFrame, names: Sequence[str], flags: Collection[str]) -> tuple[DataFrame, dict]:
    """One row with the rank correlation of each pair as ``spearman_a_b``, and what ``mean_ranks`` found in common.

    ``flags`` are columns of 1 and 0 only. Ranks of two values are a linear function of them, so
    flags are correlated as they are.
    """
    ranked, common = mean_ranks(values, names)
    columns = range(len(names))

    def held(a: int, b: int) -> tuple[int, int]:
        return common.get((a, b), (0, 0))

    def rank(a: int, b: int) -> str:
        if names[a] in flags:
            return names[a]
        # Where all rows with the first column have the second too, the ranks are those among all its rows.
        return f"_rank_{a}_{a if held(a, b)[0] == held(a, a)[0] else b}"

    # A column of many values is joined by a shuffle of all rows: these come first, while rows are short.
    for a in sorted(columns, key=lambda a: held(a, a)[1], reverse=True):
        if names[a] not in flags:
            needed = {rank(a, b): F.col("ranks")[b].alias(rank(a, b)) for b in [*columns, a]}
            own = ranked.where(F.col("column") == a).select(F.col("value").alias(names[a]), *needed.values())
            few = held(a, a)[1] <= BROADCAST_VALUES
            values = values.join(F.broadcast(own) if few else own, names[a], "left").drop(names[a])
    pairs = combinations(columns, 2)
    return values.agg(*[F.corr(rank(a, b), rank(b, a)).alias(f"spearman_{a}_{b}") for a, b in pairs]), common


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``pearson`` and ``spearman`` of each pair of columns, and the ``rows`` that have both.

    Columns are numeric or boolean (1 and 0). ``column_a`` is the smaller name. Equal values
    share the mean of their ranks. Both figures are NULL where a column has fewer than
    two different values in these rows.
    """
    names = sorted(columns)
    flags = {name for name in names if rows.schema[name].dataType == BooleanType()}
    pairs = list(combinations(range(len(names)), 2))
    values = rows.select(*[F.col(name).cast("double").alias(name) for name in names]).persist(StorageLevel.DISK_ONLY)
    try:
        by_rank, common = rank_correlations(values, names, flags)
        linear = values.agg(*[F.corr(names[a], names[b]).alias(f"pearson_{a}_{b}") for a, b in pairs])
        figures = linear.crossJoin(by_rank).checkpoint()
    finally:
        values.unpersist()

    def result(a: int, b: int):
        n, different = common.get((a, b), (0, 0))
        varied = F.lit(min(different, common.get((b, a), (0, 0))[1]) > 1)
        return F.struct(
            F.lit(names[a]).alias("column_a"),
            F.lit(names[b]).alias("column_b"),
            F.lit(n).cast("bigint").alias("rows"),
            F.when(varied, F.col(f"pearson_{a}_{b}")).alias("pearson"),
            F.when(varied, F.col(f"spearman_{a}_{b}")).alias("spearman"),
        )

    return figures.select(F.inline(F.array(*[result(a, b) for a, b in pairs])))
