"""Mixing the sources of a corpus to target weights, in shards that each hold a fair draw of all.

Every source gets a target in words. Its texts fall into blocks by a hash of their ids,
which also is their random order. The target says how many blocks the mix
takes: whole passes over the source, then part of another. These exact quotas are
split among the output shards down a binary tree: each node deals its blocks to its two
halves by a multivariate hypergeometric draw, as if they came from one well-shuffled
pile. A node's draw depends on the seed and its place alone, so any task can walk
down to the shards it needs, and a task that runs again finds the same. Each shard
then has a stretch of every source's blocks that no other has, and shuffles its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.session import shared_root

WORD = r"[^\x20\x09-\x0D]+"
#: A word with the white space before it.
WORD_AND_GAP = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
#: Words of a source that are dealt together.
BLOCK_WORDS = 1 << 17
#: Words of an output shard.
SHARD_WORDS = 1 << 22
#: Shards that one task finds the quotas of; a power of two.
SUBTREE = 256
#: Bytes of a table that is sent to every task. A larger one is joined by a shuffle.
SENT_BYTES = 32_000_000


def share_out(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target`` to sources with a ``weight`` and a ``size``: their share of ``total`` by weight.

    No target passes ``most`` times the source's size; what is above is shared
    by weight among the others, until none is above. In order of size to weight, full
    sources come first. All others get the same per weight: the largest value that
    any place in this order leaves for those from there on.
    """
    order = Window.orderBy(F.expr("size / weight"), "number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    spent = F.coalesce(F.sum(F.col("size") * most).over(before), F.lit(0.0))
    real = sources.where("size > 0 AND weight > 0").withColumn("left", (total - spent) / F.sum("weight").over(onward))
    level = real.select("*", F.max("left").over(Window.partitionBy()).alias("level"))
    targets = level.select("number", F.least(F.col("size") * F.lit(float(most)), F.col("level") * F.col("weight")).alias("target"))
    return sources.join(targets, "number", "left").fillna(0.0, ["target"])


def shard_quotas(numbers: np.ndarray, blocks: np.ndarray, shards: int, first: int, seed: int) -> Iterator[tuple]:
    """How many ``blocks`` of each source go to the shards from ``first`` on, up to ``SUBTREE`` of them.

    Gives shard, source numbers, first block and number of blocks.
    """
    total = int(blocks.sum())

    def upto(shard):
        return min(shard, shards) * total // shards

    width = max(SUBTREE, 1 << (shards - 1).bit_length())
    nodes = [(0, width, np.zeros_like(blocks), blocks)]
    while nodes:
        low, width, start, count = nodes.pop()
        if low >= min(shards, first + SUBTREE) or low + width <= first:
            continue
        if width == 1:
            some = count > 0
            yield low, numbers[some], start[some], count[some]
            continue
        half = width // 2
        draw = np.random.default_rng([seed, low, width])
        left = draw.multivariate_hypergeometric(count, upto(low + half) - upto(low), method="marginals")
        nodes += [(low, half, start, left), (low + half, half, start + left, count - left)]


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """The shard of every block that is taken: ``number`` of its source, ``item`` and ``shard``.

    ``quotas`` has the ``number`` of each source and the ``items`` that the mix takes of it.
    """

    def walk(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        parts = [
            pd.DataFrame({"number": numbers, "shard": shard, "first": first, "blocks": count})
            for shard, numbers, first, count in shard_quotas(
                rows["number"].to_numpy(), rows["items"].to_numpy(), shards, int(key[0]) * SUBTREE, seed
            )
        ]
        return pd.concat(parts) if parts else pd.DataFrame(columns=["number", "shard", "first", "blocks"])

    subtrees = F.explode(F.sequence(F.lit(0), F.lit((shards - 1) // SUBTREE))).alias("subtree")
    dealt = (
        quotas.where("items > 0")
        .select("number", "items", subtrees)
        .groupBy("subtree")
        .applyInPandas(walk, "number bigint, shard bigint, first bigint, blocks bigint")
    )
    return dealt.select("number", "shard", F.expr("explode(sequence(first, first + blocks - 1))").alias("item"))


def sent(table: DataFrame, bytes_each: int = 64) -> DataFrame:
    """Mark a checkpointed table for broadcast if its rows, of about so many bytes, are few enough."""
    return F.broadcast(table) if table.count() * bytes_each <= SENT_BYTES else table


def draw_mix(
    docs: DataFrame,
    weights: DataFrame,
    repeats: float = 1.5,
    most: int = 2,
    id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 1,
) -> DataFrame:
    """Add to each document which shards of the mix take it, and how much of it.

    ``weights`` has the columns ``source`` and ``weight``, one row per source; NULL
    is a source like others. The mix has ``repeats`` times the words of all
    documents, and no document more than ``most`` times. New columns, which replace
    others of these names: ``size`` (words; none if the text is NULL), ``source_size``,
    ``target`` (words that the mix takes of the source) and ``draws``, an array of
    ``shard``, ``copy`` (0 for the first time a text is taken) and ``words``. These words
    are all of the document's but for one document per source, whose first ones fill
    the target, rounded to a whole word. Documents without words, those of sources
    without a weight, and those left over have no draws. Rows with equal ids stay together
    in the order; where the target ends among them, each gives an equal part of
    its words.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), id).alias("at"),
    )
    sizes = rows.drop("doc").checkpoint()

    known = weights.select(F.col("source").alias("weighed"), F.col("weight").cast("double").alias("weight"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    sources = (
        sources.join(known, sources["source"].eqNullSafe(known["weighed"]), "left")
        .select(
            F.row_number().over(Window.orderBy("source")).cast("bigint").alias("number"),
            F.col("source").alias("name"),
            "size",
            F.coalesce("weight", F.lit(0.0)).alias("weight"),
        )
        .checkpoint()
    )
    total, longest = sources.agg(F.sum("size"), F.max(F.octet_length("name"))).first()
    total = (total or 0) * repeats
    sources = (
        share_out(sources, total, most)
        .select(
            "number",
            "name",
            F.col("size").alias("source_size"),
            "target",
            F.expr(f"greatest(1, ceil(size / {block_words}))").alias("slots"),
            F.expr("if(size > 0, bigint(round(target)) div size, 0)").alias("passes"),
            F.expr("if(size > 0, bigint(round(target)) % size, 0)").alias("rest"),
        )
        .checkpoint()
    )
    by_name = sent(sources, 64 + (longest or 0))

    def placed(rows):
        named = rows.join(by_name, rows["source"].eqNullSafe(by_name["name"]))
        return named.withColumn("slot", F.expr("pmod(at, slots)"))

    so_far = Window.partitionBy("number").orderBy("slot")
    blocks = (
        placed(sizes)
        .groupBy("number", "slot", "passes", "rest")
        .agg(F.sum("size").alias("words"))
        .select(
            "*",
            (F.row_number().over(so_far) - 1).cast("bigint").alias("index"),
            (F.sum("words").over(so_far) - F.col("words")).alias("before"),
        )
        .checkpoint()
    )
    quotas = blocks.groupBy("number").agg(
        F.count("*").alias("blocks"), (F.first("passes") * F.count("*") + F.count_if(F.expr("before < rest"))).alias("items")
    ).checkpoint()

    # The text at which each source's target ends, in the one block where it does.
    ending = blocks.where("before < rest AND rest < before + words").select(
        "number", "slot", F.expr("rest - before").alias("room")
    )
    in_order = Window.partitionBy("number", "slot").orderBy("at")
    ends = (
        placed(sizes)
        .join(sent(ending.checkpoint()), ["number", "slot"])
        .groupBy("number", "slot", "room", "at")
        .agg(F.sum("size").alias("end_words"))
        .withColumn("room", F.col("room") - F.sum("end_words").over(in_order) + F.col("end_words"))
        .where("room > 0 AND room <= end_words")
        .select("number", "slot", F.col("at").alias("end"), "room", "end_words")
    )

    shards = max(1, round(total / shard_words))
    copies = (
        deal_blocks(quotas.select("number", "items"), shards, seed)
        .join(quotas.select("number", "blocks"), "number")
        .groupBy("number", F.expr("item % blocks").alias("index"))
        .agg(F.sort_array(F.collect_list(F.expr("struct(item div blocks AS copy, shard)"))).alias("copies"))
    )
    plan = (
        blocks.select("number", "slot", "index")
        .join(copies, ["number", "index"])
        .join(ends, ["number", "slot"], "left")
        .select("number", "slot", "copies", "end", "room", "end_words")
        .checkpoint()
    )
    part = "CASE WHEN c.copy < passes OR end IS NULL OR at < end THEN size WHEN at = end THEN size * room div end_words ELSE 0 END"
    draws = F.expr(f"filter(transform(copies, c -> struct(c.shard, int(c.copy) AS copy, {part} AS words)), d -> d.words > 0)")
    new = ["size", "source_size", "target", "draws"]
    return (
        placed(rows)
        .join(sent(plan, 128), ["number", "slot"], "left")
        .withColumn("draws", F.coalesce(draws, F.array().cast("array<struct<shard:bigint,copy:int,words:bigint>>")))
        .select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in new], *new)
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 1, **options
) -> DataFrame:
    """The mixed corpus: a row for each time a document is taken, dealt by ``shard`` and shuffled within it.

    Takes the options of ``draw_mix``. Columns are those of the documents, then
    ``shard``, ``copy`` and ``words``; columns named like those that ``draw_mix`` adds hold its values. A text taken in part ends with its last word taken.
    Write the result partitioned by ``shard``, or as it is: one partition holds whole shards.
    """
    new = ["shard", "copy", "words"]
    drawn = draw_mix(docs, weights, id=id, text=text, seed=seed, **options).withColumn("\x01d", F.explode("draws"))
    pieces = F.slice(F.regexp_extract_all(text, F.lit(WORD_AND_GAP), 0), 1, F.col("\x01d.words").cast("int"))
    cut = F.when(F.col("\x01d.words") < F.col("size"), F.array_join(pieces, "")).otherwise(F.col(text))
    columns = [c for c in docs.columns if c not in new]
    mixed = drawn.select(
        *[cut.alias(c) if c == text else F.col(c) for c in columns], *[F.col("\x01d")[c].alias(c) for c in new]
    )
    order = F.xxhash64(F.lit(seed), "shard", "copy", id)
    return mixed.repartition("shard").sortWithinPartitions("shard", order)
