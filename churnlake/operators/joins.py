"""Key joins: enrichment, feature lookups and training-set recipes.

Joins are plain equi-joins on the key; Catalyst chooses broadcast or
sort-merge by the measured size of each side, and adaptive execution splits
skewed partitions. No side is forced into a broadcast here, because feature
tables grow with the customer base.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession


def enrich_inner(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join keeping one copy of the keys; NULL keys never match."""
    return left.join(right, list(keys), "inner")


@dataclass(frozen=True)
class Lookup:
    """Attach columns of a keyed table by key.

    ``features=None`` takes every non-key column of the table.
    """

    table: str
    keys: tuple[str, ...]
    features: tuple[str, ...] | None = None

    def frame(self, spark: SparkSession) -> DataFrame:
        df = spark.table(self.table)
        cols = self.features
        if cols is None:
            cols = tuple(c for c in df.columns if c not in self.keys and not c.startswith("_"))
        return df.select(*self.keys, *cols)


def feature_lookup(
    spark: SparkSession, base: DataFrame, lookups: Sequence[Lookup]
) -> DataFrame:
    """Left-join each lookup to ``base`` by its keys.

    Every base row survives; a key without a match gets NULL features. A
    feature whose name is already a base column is an error rather than a
    silent rename.
    """
    out = base
    for lk in lookups:
        feats = lk.frame(spark)
        clash = [c for c in feats.columns if c not in lk.keys and c in out.columns]
        if clash:
            raise ValueError(f"lookup {lk.table} repeats base columns {clash}")
        out = out.join(feats, list(lk.keys), "left")
    return out


def lookup_with_precedence(
    spark: SparkSession, base: DataFrame, lookups: Sequence[Lookup]
) -> DataFrame:
    """Like :func:`feature_lookup`, but a base column wins over a looked-up one."""
    out = base
    for lk in lookups:
        feats = lk.frame(spark)
        kept = [c for c in feats.columns if c in lk.keys or c not in out.columns]
        out = out.join(feats.select(*kept), list(lk.keys), "left")
    return out


def left_lookup(
    base: DataFrame, features: DataFrame, keys: Sequence[str], base_wins: bool = True
) -> DataFrame:
    """Left-join a keyed feature frame; every base row appears once.

    With ``base_wins`` a column present on both sides keeps the base value;
    otherwise such a clash is an error. The feature frame must be unique per key.
    """
    shared = [c for c in features.columns if c not in keys and c in base.columns]
    if shared and not base_wins:
        raise ValueError(f"lookup repeats base columns {shared}")
    return base.join(features.drop(*shared), list(keys), "left")


@dataclass(frozen=True)
class TrainingSetSpec:
    """Recipe of a training set: lookups, label, excluded columns and base table.

    The recipe is small and serialisable, so a saved model can carry it and
    scoring can replay the same lookups on new keys.
    """

    lookups: tuple[Lookup, ...]
    label: str | None = None
    exclude: tuple[str, ...] = field(default_factory=tuple)
    base: str | None = None

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "TrainingSetSpec":
        raw = json.loads(text)
        lookups = tuple(
            Lookup(
                lk["table"],
                tuple(lk["keys"]),
                None if lk["features"] is None else tuple(lk["features"]),
            )
            for lk in raw["lookups"]
        )
        return TrainingSetSpec(lookups, raw["label"], tuple(raw["exclude"]), raw.get("base"))

    def load_df(self, spark: SparkSession, base: DataFrame, keep_keys: bool = False) -> DataFrame:
        """Apply the lookups to ``base``, then drop the excluded columns."""
        df = feature_lookup(spark, base, self.lookups)
        if self.label is not None and self.label not in df.columns:
            raise ValueError(f"label {self.label!r} not in the training set")
        drop = [c for c in self.exclude if not keep_keys or c not in self.key_columns()]
        return df.drop(*drop)

    def key_columns(self) -> list[str]:
        keys: list[str] = []
        for lk in self.lookups:
            keys.extend(k for k in lk.keys if k not in keys)
        return keys
