"""SimHash fingerprints and their near-duplicate groups.

Equal fingerprints collapse first. Two fingerprints that differ in few bits agree
on some of several bit ranges, so they meet under a shared key. Within a key the
fingerprints are stored as bit planes: one machine word holds the same bit of 64
fingerprints, and carry-save counters add up the differing bits of 64 pairs at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.llm.components import connected_components
from churnlake.llm.texts import column_bytes, map_blocks
from churnlake.session import shared_root

BITS = 64
#: Fingerprints of one key that are compared in one place; larger keys are split.
CELL = 4096
PLANES_PER_CHECK = 8


def fingerprints(texts: list[bytes | None], shingle: int) -> np.ndarray:
    """64-bit SimHash of each text: bit by bit, what over half the shingle hashes have."""
    hashes, counts = [], []
    for text in texts:
        words = (text or b"").lower().split()
        runs = zip(*[words[k:] for k in range(shingle)]) if len(words) >= shingle else [words] if words else []
        own = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
        hashes.append(np.array(own, "<u8"))
        counts.append(len(own))
    out = np.zeros(len(texts), "<u8")
    full = np.flatnonzero(counts)
    if len(full):
        sizes = np.array(counts)[full]
        bits = np.unpackbits(np.concatenate(hashes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, np.cumsum(sizes) - sizes, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > sizes[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprint_table(docs: DataFrame, shingle: int) -> DataFrame:
    """``id`` and ``simhash`` (bigint) of each whole ``text``, over shingles of ``shingle`` words."""

    def per_block(block):
        return {"id": block.column("id"), "simhash": fingerprints(column_bytes(block, "text"), shingle).view(np.int64)}

    schema = T.StructType([docs.schema["id"], T.StructField("simhash", T.LongType())])
    return map_blocks(docs, per_block, schema, "text")


def near_pairs(values: np.ndarray, group: np.ndarray, radius: int, side: np.ndarray):
    """Yield index pairs (i, i + step), step by step, of one group within ``radius`` bits.

    Groups lie together. Where ``side`` is not zero, only rows of different sides
    are compared. Counters start so high that they overflow beyond the radius. A
    block of 64 pairs is given up as soon as all its pairs have overflowed.
    """
    n = len(values)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(np.pad(bits, ((0, -n % 64), (0, 0))), axis=0, bitorder="little")
    planes = np.ascontiguousarray(packed.T).view(np.uint64)
    ends = np.searchsorted(group, group, side="right")
    places = max(1, int(radius).bit_length())
    start = (1 << places) - 1 - radius
    for step in range(1, int((ends - np.arange(n)).max(initial=0))):
        first = np.flatnonzero(ends[: n - step] > np.arange(step, n))
        first = first[(side[first] == 0) | (side[first] != side[first + step])]
        if not len(first):
            continue
        wanted = np.zeros(planes.shape[1] * 64, np.uint8)
        wanted[first] = 1
        over = ~np.packbits(wanted, bitorder="little").view(np.uint64)
        live = np.flatnonzero(~over)
        over = over[live]
        # Blocks without a wanted pair are never looked at.
        whole = step // 64
        near = np.minimum(live + whole, planes.shape[1] - 1)
        far = np.minimum(near + 1, planes.shape[1] - 1)
        bits = step % 64
        counters = [np.full(len(live), ~np.uint64(0) if start >> k & 1 else np.uint64(0)) for k in range(places)]
        for plane in range(BITS):
            row = planes[plane]
            other = row[near] >> np.uint64(bits) | row[far] << np.uint64(64 - bits) if bits else row[near]
            carry = row[live] ^ other
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            over = over | carry
            if plane % PLANES_PER_CHECK == PLANES_PER_CHECK - 1:
                open_ = np.flatnonzero(~over)
                if len(open_) < len(live):
                    live, near, far, over = live[open_], near[open_], far[open_], over[open_]
                    counters = [c[open_] for c in counters]
                if not len(live):
                    break
        if len(live):
            found = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
            block, bit = np.nonzero(found)
            i = live[block] * 64 + bit
            yield i, i + step


def near_links(cells: pa.RecordBatch, radius: int) -> tuple[list[int], list[int]]:
    """Links that join all fingerprints of each cell which are near each other.

    Pairs already joined by earlier links add none, so a cell has fewer links than rows.
    """
    members = cells.column("members")
    flat = members.flatten()
    sizes = np.diff(members.offsets.to_numpy())
    group = np.repeat(np.arange(len(sizes)), sizes)
    values, nodes, side = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(3))
    root = list(range(len(values)))
    label = np.arange(len(values))

    def top(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    a, b = [], []
    for left, right in near_pairs(values.view(np.uint64), group, radius, side):
        new = label[left] != label[right]
        joined = False
        for i, j in zip(left[new].tolist(), right[new].tolist()):
            i, j = top(i), top(j)
            if i != j:
                root[max(i, j)] = min(i, j)
                a.append(int(nodes[i]))
                b.append(int(nodes[j]))
                joined = True
        if joined:
            label = np.array(root)
            while (label != label[label]).any():
                label = label[label]
    return a, b


def bit_range_keys(value: str, radius: int) -> F.Column:
    """Keys of a fingerprint, one of which it shares with any other within ``radius`` bits.

    Of ``radius + 1`` ranges of bits at least one is free of differences, and so is
    one of as many ranges of the other bits. A key names both ranges and their bits.
    """
    parts = radius + 1
    cuts = [BITS * k // parts for k in range(parts + 1)]
    keys = []
    for a, b in zip(cuts, cuts[1:]):
        others = [k for k in range(BITS) if not a <= k < b]
        for k in range(parts):
            own = [*range(a, b), *others[len(others) * k // parts : len(others) * (k + 1) // parts]]
            mask = sum(1 << bit for bit in own)
            mask -= (mask >> 63) << 64
            keys.append(F.xxhash64(F.lit(len(keys)), F.col(value).bitwiseAND(F.lit(mask).cast("bigint"))))
    return F.array(*keys)


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Fingerprint and group of every document: ``id``, ``simhash``, ``component_id``.

    A text with fewer words than a shingle is one shingle. Documents link if their fingerprints differ in ``radius`` bits or fewer. The
    component is the smallest id reachable over links, the document's own included.
    Texts without words, and NULL ones, have
    fingerprint zero and link like any others. ``id`` is a unique integer; rows where
    it is NULL form no links and get no component.
    """
    spark = docs.sparkSession
    shared_root(spark)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    prints = fingerprint_table(rows, shingle).checkpoint()
    distinct = prints.where("id IS NOT NULL").groupBy("simhash").agg(F.min("id").alias("node"))
    keyed = distinct.select("simhash", "node", F.explode(bit_range_keys("simhash", radius)).alias("key"))
    # A key with more rows than a cell holds is dealt into parts; every two parts meet in a cell.
    shared = keyed.groupBy("key").count().where("count > 1")
    parts = F.when(F.col("count") > CELL, F.ceil(F.col("count") * 2 / CELL)).otherwise(1).cast("int")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = (
        keyed.join(shared.select("key", parts.alias("parts")), "key")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("key", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))
        .agg(
            F.collect_list(
                F.struct("simhash", "node", F.when(F.col("part") == F.col("other"), 0).otherwise(F.sign(F.col("part") - F.col("other"))).cast("int").alias("side"))
            ).alias("members")
        )
        .where(F.size("members") > 1)
        .select("members")
    )

    def compare(batches):
        for batch in batches:
            a, b = near_links(batch, radius)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    components = connected_components(cells.mapInArrow(compare, "a bigint, b bigint"))
    groups = distinct.join(components, "node", "left").select(
        "simhash", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "simhash", "left").select(
        F.col("id").alias(id), "simhash", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def keep_first(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents with the smallest id of their near-duplicate group, as they are.

    Rows where ``id`` is NULL stay.
    """
    later = near_duplicates(docs, id, text, **options).where(F.col(id) > F.col("component_id")).select(id)
    return docs.join(later, id, "left_anti").select(*docs.columns)
