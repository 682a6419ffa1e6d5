"""Search for groups of rows with a raised rate, described by a few conditions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.session import shared_root


def subsets(items: Column, size: int, base: int) -> Column:
    """All choices of ``size`` elements of an array of numbers below ``base``, each packed as one number."""
    if size == 1:
        return items
    return F.flatten(
        F.transform(
            items,
            lambda item, at: F.transform(
                subsets(F.slice(items, at + 2, F.size(items)), size - 1, base), lambda later: later * base + item
            ),
        )
    )


def common_values(values: DataFrame, names: Sequence[str], total: int, least_percent: int) -> list[tuple[str, str]]:
    """Column and value, in order, wherever at least ``least_percent`` of the ``total`` rows have that value."""
    pairs = F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in names])
    counted = values.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("name", "value").agg(F.count("*").alias("n"))
    return sorted((row.name, row.value) for row in counted.where(F.col("n") * 100 >= total * least_percent).collect())


def count_segments(values: DataFrame, names: Sequence[str], common: Sequence[tuple[str, str]], most: int) -> DataFrame:
    """``rows`` and ``positives`` of each combination of up to ``most`` of the ``common`` values.

    Conditions are numbered from 1 in the order of ``common``, and a ``segment`` is one number
    made of theirs; that of all rows is 0.
    """
    conditions = []
    for name in names:
        own = [(value, k) for k, (column, value) in enumerate(common, 1) if column == name]
        if own:
            numbers = F.create_map(*[F.lit(x) for value, k in own for x in (value, k)])
            conditions.append(F.try_element_at(numbers, F.col(name)))
    # Only the numbers are shuffled, which are far shorter than the texts.
    met = F.array_compact(F.array(*conditions).cast("array<int>"))
    profiles = values.groupBy(met.alias("met")).agg(F.count("*").alias("n"), F.count_if("positive").alias("hits"))
    everything = F.array(F.lit(0).cast("bigint"))
    choices = F.concat(everything, *[subsets(F.col("met"), k + 1, len(common) + 1) for k in range(most)])
    return (
        profiles.withColumn("met", F.col("met").cast("array<bigint>"))
        .select("n", "hits", F.explode(choices).alias("segment"))
        .groupBy("segment")
        .agg(F.sum("n").alias("rows"), F.sum("hits").alias("positives"))
    )


def raised_segments(
    rows: DataFrame, attributes: Mapping[str, Column], positive: Column, most: int = 3, least_percent: int = 1
) -> DataFrame:
    """Segments of up to ``most`` conditions whose rate of ``positive`` is above that of each part.

    A condition is ``attribute=value``, with the value as text; NULL meets none. A segment
    needs ``least_percent`` of all rows. Its parts leave out one condition; its rate must be
    above theirs and above that of all rows, compared as fractions. ``gain`` is the
    distance to the highest part.

    A segment is never larger than its parts, so only values that have enough rows
    themselves are combined: at most ``100 / least_percent`` for each attribute, whatever the
    number of rows. Rows that are equal in these values are counted first, then each combination
    adds to the counts of its own segments. ``rows`` are computed once and kept on disk
    meanwhile. Raises ValueError where the combinations of ``most`` values don't fit a 64-bit number.
    """
    names = sorted(attributes)
    values = rows.select(*[attributes[name].cast("string").alias(name) for name in names], positive.alias("positive"))
    shared_root(rows.sparkSession)
    values.persist(StorageLevel.DISK_ONLY)
    try:
        total = values.count()
        common = common_values(values, names, total, least_percent)
        base = len(common) + 1
        if base**most >= 1 << 63:
            raise ValueError(f"{len(common)} values are too many to combine {most} of them; raise least_percent")
        counts = count_segments(values, names, common, most).where(F.col("rows") * 100 >= total * least_percent).checkpoint()
    finally:
        values.unpersist()
    texts = F.array(*[F.lit(f"{name}={value}") for name, value in common]).cast("array<string>")
    numbers = F.array(*[F.expr(f"segment div {base**k} % {base}") for k in range(most)])
    counts = counts.withColumn("parts", F.filter(numbers, lambda k: k > 0)).drop("segment")
    less = F.transform(
        F.sequence(F.lit(1), F.size("parts")),
        lambda at: F.concat(F.slice("parts", 1, at - 1), F.slice("parts", at + 1, F.size("parts"))),
    )
    # All rows are compared too, but are a part of single conditions only.
    all_rows = F.array(F.array().cast("array<bigint>"))
    compared = counts.where(F.size("parts") > 0).withColumn("part", F.explode(F.array_union(less, all_rows)))
    parts = counts.select(F.col("parts").alias("part"), F.col("rows").alias("part_n"), F.col("positives").alias("part_hits"))
    # Each choice of attributes has at most 100 / least_percent segments, however many rows there are.
    parts = F.broadcast(parts)
    above = F.col("positives").cast("decimal(19)") * F.col("part_n") > F.col("part_hits").cast("decimal(19)") * F.col("rows")
    is_part = F.size("part") == F.size("parts") - 1
    rate = F.col("positives") / F.col("rows")
    return (
        compared.join(parts, "part")
        .groupBy("parts", "rows", "positives")
        .agg(F.every(above).alias("above"), F.max(F.when(is_part, F.col("part_hits") / F.col("part_n"))).alias("highest"))
        .where("above")
        .select(
            F.array_join(F.transform("parts", lambda k: F.element_at(texts, k.cast("int"))), " & ").alias("segment"),
            F.size("parts").alias("conditions"),
            "rows",
            "positives",
            rate.alias("rate"),
            (rate - F.col("highest")).alias("gain"),
        )
    )
