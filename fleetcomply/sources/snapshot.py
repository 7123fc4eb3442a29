"""A device snapshot keyed by ``externalId``: apply accepted records as an upsert.

The new snapshot is every new record plus every old record whose key no new record
has (a left anti join, so the old side never has to fit anywhere). Applying the same
records again gives the same snapshot. Versions are written side by side, in any store
that Spark can write to. The current version is the newest one whose write was completed,
so an interrupted write changes nothing and readers of the old version are never disturbed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from fleetcomply.session import materialize, names_in, path_exists

_VERSION = re.compile(r"^v(\d{6,})$")


def upsert(old: DataFrame, new: DataFrame, key: str = "externalId") -> DataFrame:
    """Rows of ``new`` plus rows of ``old`` whose key does not occur in ``new``."""
    kept = old.join(new.select(key), key, "left_anti").select(*new.columns)
    return new.unionByName(kept)


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all versions under ``root``, complete or not, newest first."""
    return sorted((int(m.group(1)) for n in names_in(spark, root) if (m := _VERSION.match(n))),
                  reverse=True)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the current snapshot version under ``root``, or None."""
    for number in _versions(spark, root):
        path = f"{root}/v{number:06d}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def store_version(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the new current version under ``root`` and read them back."""
    newest = max(_versions(spark, root), default=0)
    return materialize(rows, f"{root}/v{newest + 1:06d}")


def write_snapshot(spark: SparkSession, root: str, new: DataFrame, key: str = "externalId",
                   initial: DataFrame | None = None) -> DataFrame:
    """Apply ``new`` to the current snapshot under ``root`` and make the result current.

    Without a current version, ``initial`` (or nothing) is the old snapshot. Returns the
    new snapshot read back from its version folder.
    """
    existing = current_version(spark, root)
    if existing is not None:
        old = spark.read.parquet(existing)
    else:
        old = new.limit(0) if initial is None else initial
    return store_version(spark, root, upsert(old, new, key))
