"""Portable per-key randomness.

A seeded ``DataFrame.sample`` depends on partitioning and row order. These
draws depend only on the seed and the key: the first eight hex digits of
MD5 of ``"<seed>:<key>"``, read as an unsigned integer and divided by 2**32.
Any engine with MD5 reproduces them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def portable_hash(seed: int, key: str | Column) -> Column:
    """A uniform draw in [0, 1) determined by ``seed`` and the key text."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def portable_hash_sql(seed: int, key_sql: str) -> str:
    """The same draw as DuckDB SQL text, for oracles."""
    return (
        f"(('0x' || substr(md5('{int(seed)}:' || {key_sql}), 1, 8))::BIGINT"
        f" / {TWO_POW_32})"
    )
