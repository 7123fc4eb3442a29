"""Runs that deliver only what changed since the one before.

The records that the compliance service holds are stored after every run, as a version of their
own. The next run compares its accepted records with them, field by field. It sends new and
changed records and lists those that vanished. A record whose delivery fails keeps its earlier
state in the store, so the next run finds it changed and sends it again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcomply.plans.pipeline import RunPlan, execute
from fleetcomply.session import materialize
from fleetcomply.sources.delivery import Transport, deliver
from fleetcomply.sources.snapshot import current_version, store_version

NEW, CHANGED, REMOVED = "new", "changed", "removed"


def compare_records(before: DataFrame, now: DataFrame, key: str = "externalId") -> DataFrame:
    """(key, change, changed_fields) of the records that differ; both sides have unique keys.

    Null equals null, and lists are compared in order. ``changed_fields`` names the differing
    columns in the order of ``now``; it is empty for new and removed records.
    """
    fields = [c for c in now.columns if c != key]
    both = (before.select(key, F.struct(*fields).alias("old"))
            .join(now.select(key, F.struct(*fields).alias("new")), key, "full_outer"))
    different = F.array_compact(F.array(*[
        F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in fields]))
    none = F.array().cast("array<string>")
    change = (F.when(F.col("old").isNull(), NEW).when(F.col("new").isNull(), REMOVED)
              .when(F.size(different) > 0, CHANGED))
    return (both.select(key, change.alias("change"),
                        F.when(change == CHANGED, different).otherwise(none).alias("changed_fields"))
            .where(F.col("change").isNotNull()))


@dataclass
class IncrementalResult:
    changes: DataFrame
    receipts: DataFrame


def deliver_changes(spark: SparkSession, accepted: DataFrame, store: str, folder: str, transport: Transport, *,
                    parallelism: int = 10) -> IncrementalResult:
    """Send what differs from the newest version in ``store``, then store what the service holds now.

    ``accepted`` has unique external ids and is a stored table. ``folder`` is a new folder for the
    changes and receipts. If the run stops before the new version is complete, the next one
    compares with the old version, and may send some records twice but leaves none out.
    """
    version = current_version(spark, store)
    before = spark.read.parquet(version) if version else accepted.limit(0)
    changes = materialize(compare_records(before, accepted), f"{folder}/changes")
    sent = accepted.join(changes.where(F.col("change") != REMOVED).select("externalId"), "externalId", "left_semi")
    receipts = deliver(spark, sent.select(accepted.columns), transport, f"{folder}/receipts", parallelism=parallelism)
    failed = receipts.where(~F.col("ok")).select("externalId")
    held = (accepted.join(failed, "externalId", "left_anti").select(accepted.columns)
            .unionByName(before.join(failed, "externalId", "left_semi").select(accepted.columns)))
    store_version(spark, store, held)
    return IncrementalResult(changes, receipts)


def incremental_run(spark: SparkSession, plan: RunPlan, root: str, transport: Transport) -> IncrementalResult:
    """A compliance run that keeps its outputs, and what the service holds after it, under ``root``."""
    if plan.options.test_overlay:
        raise PermissionError("forced-pass records must not become what the next run is compared with")
    result = execute(spark, plan, f"{root}/runs/{uuid.uuid4().hex[:8]}", deliver_records=False)
    return deliver_changes(spark, result.accepted, f"{root}/delivered", result.folder, transport)
