"""A model registry on shared storage that any number of jobs may write to at once.

Each registered bundle is a version with a stage: ``Staging`` (a candidate awaiting its
acceptance test), ``Production`` or ``Archived``. The registry is a folder of numbered
events, one small file each, and a number can be taken only once. A job that loses the
race for a number reads what happened since and tries the next one, so no registration is
lost and no version number is given twice. A promotion is one event: readers see the
new production version and the archived one at the same time.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from churnlake.session import shared_root

SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("stage", T.StringType(), False),
        T.StructField("registered_at", T.TimestampType(), False),
    ]
)
EVENTS = "number int, name string, version int, path string, stage string, at timestamp"


def registry_folder(spark: SparkSession, registry: str) -> str:
    return f"{shared_root(spark)}/registries/{registry}"


def versions_after(events: list[Row]) -> list[Row]:
    """All versions with the stage that each has after ``events``."""
    found: dict[tuple[str, int], dict] = {}
    for e in events:
        if e.stage == "Production":
            for other in found.values():
                if other["name"] == e.name and other["stage"] == "Production":
                    other["stage"] = "Archived"
        if e.path is None:
            found[e.name, e.version]["stage"] = e.stage
        else:
            found[e.name, e.version] = dict(
                name=e.name, version=e.version, path=e.path, stage=e.stage, registered_at=e.at
            )
    return [Row(**v) for v in found.values()]
