"""A check of the source tables before a run: is each there, and what is wrong with its rows?

Each table is read once, with its id, arrival position and scan time only. Rows are first reduced
to one for each device id, so a device with a large share of a table costs no more than others when
the ids are looked up among the devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcomply.config import DEFAULT_RULES, Rules
from fleetcomply.operators.conform import resource_id
from fleetcomply.sources.registry import CHILD_TABLES
from fleetcomply.sources.tables import Columns, MissingTableError, arrival_order, read_table

REQUIRED = {"users": True, "devices": True} | {spec.name: spec.required for spec in CHILD_TABLES}
FINDINGS = ("rows", "repeated_rows", "null_ids", "unknown_ids", "newest_scan")


def source_tables(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame | None]:
    """Every registered table by name; None for one that isn't there."""
    found: dict[str, DataFrame | None] = {}
    for name in REQUIRED:
        try:
            found[name] = read_table(spark, tables_dir, name, rules=rules)
        except MissingTableError:
            found[name] = None
    return found


def _ids(table: DataFrame) -> DataFrame:
    cols = Columns(table)
    scanned = cols.get("timestamp0", "timestamp").cast("timestamp")
    return cols.df.select(resource_id(cols).alias("rid"), arrival_order(cols.df).alias("_ord"), scanned.alias("scanned"))


def _findings(name: str, table: DataFrame, devices: DataFrame) -> DataFrame:
    per_id = _ids(table).groupBy("rid").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("_ord").alias("distinct"), F.max("scanned").alias("newest"))
    unknown = F.lit(0)
    if name not in ("users", "devices"):
        known = _ids(devices).select(F.col("rid").alias("known")).distinct()
        per_id = per_id.join(known, F.col("rid") == F.col("known"), "left")
        unknown = F.when(F.col("rid").isNotNull() & F.col("known").isNull(), F.col("n"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return per_id.agg(total(F.col("n")).alias("rows"), total(F.col("n") - F.col("distinct")).alias("repeated_rows"),
                      total(F.when(F.col("rid").isNull(), F.col("n"))).alias("null_ids"),
                      total(unknown).alias("unknown_ids"), F.max("newest").alias("newest_scan"))


def preflight(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """One row for each registered table: table, required, present, and what was found in it.

    ``repeated_rows`` counts rows that repeat an arrival position, ``null_ids`` rows without a
    device id and ``unknown_ids`` rows of a device that the devices table doesn't have. For an
    absent optional table these and ``newest_scan`` are null. Raises MissingTableError if a
    required table is absent.
    """
    absent = [name for name, required in REQUIRED.items() if required and tables.get(name) is None]
    if absent:
        raise MissingTableError(f"required tables are not available: {', '.join(absent)}")
    out = None
    for name, required in REQUIRED.items():
        table = tables.get(name)
        if table is None:
            found = spark.range(1).select(*[F.lit(None).cast("timestamp" if c == "newest_scan" else "bigint").alias(c)
                                            for c in FINDINGS])
        else:
            found = _findings(name, table, tables["devices"])
        row = found.select(F.lit(name).alias("table"), F.lit(required).alias("required"),
                           F.lit(table is not None).alias("present"), *FINDINGS)
        out = row if out is None else out.unionByName(row)
    return out
