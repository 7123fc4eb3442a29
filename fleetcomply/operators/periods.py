"""Periods in dated rows: drives without encryption, outages of the compliance service.

A period is a series of successive rows of one key, so every row must know what came before it.
One key can hold a large share of all rows (the service log has two operations in all), so the rows
of a key are cut into pieces of time. Each piece is looked through by itself, and one row for each
piece carries over what the pieces before it held. No task gets all rows of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcomply.functions.text import non_empty
from fleetcomply.operators.conform import resource_id
from fleetcomply.operators.signals import encryption_enabled
from fleetcomply.sources.tables import Columns

SCAN_PIECE = 30 * 24 * 3600
LOG_PIECE = 60


def latest_before(points: DataFrame, marked: Column, name: str, piece_seconds: int) -> DataFrame:
    """Adds ``name``: the newest ``at`` before the row's own of the rows of its ``key`` that are ``marked``.

    ``points`` has one row for each ``key`` and time ``at``. Put keys that can be null into a struct.
    """
    rows = points.withColumns({"_piece": F.floor(F.unix_micros("at") / (piece_seconds * 1_000_000)),
                               "_marked": F.when(marked, F.col("at"))})
    before = Window.unboundedPreceding, -1
    carried = rows.groupBy("key", "_piece").agg(F.max("_marked").alias("_last")).select(
        "key", "_piece", F.max("_last").over(Window.partitionBy("key").orderBy("_piece").rowsBetween(*before)).alias("_carried"))
    within = rows.withColumn(
        "_within", F.max("_marked").over(Window.partitionBy("key", "_piece").orderBy("at").rowsBetween(*before)))
    return within.join(carried, ["key", "_piece"]).select(*points.columns, F.coalesce("_within", "_carried").alias(name))


def encryption_gaps(bitlocker: DataFrame) -> DataFrame:
    """Per device and drive, the longest series of successive scans that found it unencrypted.

    Scan time decides, not arrival; of several scans at one time the last to arrive counts. Scans
    without a device id or a time are left out. A row without a drive letter is about ``C:``.
    ``encrypted_at`` is the scan that ended the gap, null while the drive is still unencrypted.
    """
    cols = Columns(bitlocker)
    fields = ("ProtectionStatus", "EncryptionPercentage")
    scans = cols.df.select(
        F.struct(resource_id(cols).alias("resource_id"),
                 F.upper(F.coalesce(non_empty(cols.get("DriveLetter")), F.lit("C:"))).alias("drive")).alias("key"),
        cols.col("timestamp0").cast("timestamp").alias("at"), cols.col("_ord").alias("_ord"),
        F.struct(*[cols.get(f).alias(f) for f in fields]).alias("bl")
    ).where(F.col("key.resource_id").isNotNull() & F.col("at").isNotNull())
    states = scans.groupBy("key", "at").agg(F.max_by(encryption_enabled(), "_ord").alias("encrypted"))
    # An encrypted scan closes the series that began after the encrypted scan before it.
    series = latest_before(states, F.col("encrypted"), "after", SCAN_PIECE).groupBy("key", "after")
    open_at = F.when(~F.col("encrypted"), F.col("at"))
    return (series.agg(F.min(open_at).alias("unencrypted_from"), F.max(open_at).alias("last_seen"),
                       F.max(F.when(F.col("encrypted"), F.col("at"))).alias("encrypted_at"), F.count(open_at).alias("scans"))
            .where("scans > 0").select("key.*", "unencrypted_from", "last_seen", "encrypted_at", "scans"))


def service_outages(log: DataFrame, gap_seconds: int = 15) -> DataFrame:
    """Stretches of failed requests, each sent at most ``gap_seconds`` after the failure before it.

    No response and statuses from 500 on are failures; rate limiting is none. ``attempts`` counts
    all requests of the operation from the first failure to the last, and ``targets`` the different
    ones that failed. Repeated log rows count once, late ones at the time they were sent.
    """
    rows = log.dropDuplicates(["_ord"]).select(
        F.struct("operation").alias("key"), F.col("sent_at").cast("timestamp").alias("at"), "target",
        (F.col("http_status").isNull() | (F.col("http_status") >= 500)).alias("failed"))
    points = rows.groupBy("key", "at").agg(F.count(F.lit(1)).alias("attempts"), F.count_if("failed").alias("failures"))
    failing = F.col("failures") > 0
    # Each failing time is grouped with the successes since the one before: they are hit if it goes on.
    failures = (latest_before(points, failing, "previous", LOG_PIECE).groupBy("key", "previous").agg(
        F.max(F.when(failing, F.col("at"))).alias("at"), F.sum("failures").alias("failures"),
        F.sum(F.when(failing, F.col("attempts"))).alias("own"), F.sum("attempts").alias("all")).where("at IS NOT NULL"))
    starts = F.col("previous").isNull() | (F.unix_micros("at") - F.unix_micros("previous") > gap_seconds * 1_000_000)
    known = failures.select("key", "at", "failures", starts.alias("starts"), F.when(starts, F.col("own")).otherwise(F.col("all")).alias("attempts"))
    placed = latest_before(known, F.col("starts"), "began", LOG_PIECE).withColumn(
        "started_at", F.when(F.col("starts"), F.col("at")).otherwise(F.col("began")))
    outages = placed.groupBy("key", "started_at").agg(
        F.max("at").alias("ended_at"), F.sum("failures").alias("failures"), F.sum("attempts").alias("attempts"))
    targets = (rows.where("failed").join(placed.select("key", "at", "started_at"), ["key", "at"])
               .select("key", "started_at", "target").distinct().groupBy("key", "started_at").agg(F.count("target").alias("targets")))
    return outages.join(targets, ["key", "started_at"]).select("key.operation", "started_at", "ended_at", "failures", "targets", "attempts")
