"""Live per-device application lists from a stream of installed-software rows.

Rows arrive as files in a landing folder, in any order and late rows included; no row
is dropped for lateness, and first-seen order is the row's arrival position ``_ord``,
not its scan time. Each micro-batch finds the smallest ``_ord`` of every distinct (device,
name, version) among its own rows; the aggregation is keyed by all three, so a device with
a tenth of all rows still spreads over every partition. It writes these entries to an
updates folder (one sub-folder per batch id, overwritten if the batch is replayed), so a
restart resumes from the checkpoint without losing or double-counting rows.
``current_app_lists`` folds the updates into one ordered list per device at any time. The
smallest of the smallest is the first, so the stream needs no state of its own, and a batch
costs as much as its rows, however many came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcomply.config import DEFAULT_RULES, Rules
from fleetcomply.functions.text import non_empty
from fleetcomply.operators.conform import conform_child
from fleetcomply.sources.tables import null_tokens
from fleetcomply.streaming.updates import write_updates

_APP = "array<struct<name:string,version:string,description:string>>"


def _items(rows: DataFrame, rules: Rules) -> DataFrame:
    c = conform_child(null_tokens(rows, rules),
                      {"name": ("product_name_0",), "version": ("product_version_0",)})
    return (c.where(F.col("rid").isNotNull())
            .select("rid", "_ord", non_empty(F.col("name")).alias("name"),
                    F.when(non_empty(F.col("name")).isNotNull(),
                           F.coalesce(non_empty(F.col("version")), F.lit("Unknown")))
                    .alias("version")))


def _firsts(entries: DataFrame) -> DataFrame:
    return entries.groupBy("rid", "name", "version").agg(F.min("first").alias("first"))


def run_app_list_stream(spark: SparkSession, source: str, schema: StructType,
                        state_dir: str, *, files_per_trigger: int = 1,
                        max_batches: int | None = None, rules: Rules = DEFAULT_RULES) -> int:
    """Process every file available under ``source``; returns the batches run now.

    ``max_batches`` stops the stream after that many micro-batches (the rest is picked
    up by the next call, from the checkpoint).
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source))
    return write_updates(_items(stream, rules).withColumnRenamed("_ord", "first"), state_dir, max_batches, _firsts)


def current_app_lists(spark: SparkSession, state_dir: str) -> DataFrame:
    """resource_id and apps: each device's first-seen distinct (name, version) list."""
    firsts = _firsts(spark.read.parquet(f"{state_dir}/updates"))
    return firsts.groupBy("rid").agg(
        F.sort_array(F.collect_list(F.when(F.col("name").isNotNull(),
                                           F.struct("first", "name", "version")))).alias("_l")
    ).select(F.col("rid").alias("resource_id"),
             F.transform("_l", lambda x: F.struct(x["name"].alias("name"),
                                                  x["version"].alias("version"),
                                                  x["name"].alias("description")))
             .cast(_APP).alias("apps"))
