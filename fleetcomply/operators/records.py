"""Merged records: a matched (user, device) pair with its eight child tables attached.

Each child table is summarised per device id first (see ``children``) and the
summaries are left-joined to the pairs on the device id. All summaries come out of an
aggregation hash-partitioned on that id, so the pairs are shuffled once and every
further join reuses the partitioning. A pair whose device has no usable id attaches
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcomply.config import DEFAULT_RULES, Rules
from fleetcomply.operators import children as ch
from fleetcomply.operators.conform import resource_id
from fleetcomply.sources.registry import CHILD_TABLES, ID_SPELLINGS, Inventory
from fleetcomply.sources.tables import Columns, arrival_order


@dataclass
class ChildSummaries:
    """Per-device summaries; ``None`` marks a table that was not supplied."""

    singles: DataFrame | None
    software: DataFrame | None
    antivirus: DataFrame | None
    firewall: DataFrame | None
    services: DataFrame | None

    @property
    def has_services(self) -> bool:
        return self.services is not None


def child_summaries(inventory: Inventory, rules: Rules = DEFAULT_RULES,
                    ids: DataFrame | None = None) -> ChildSummaries:
    """Summaries of the supplied child tables.

    ``ids`` (column ``rid``) names the devices that records can use. Software and service
    lists, which grow with a device's rows, are built for these devices only.
    """
    def opt(name, fn):
        df = inventory.child(name)
        return None if df is None else fn(df)

    return ChildSummaries(
        singles=ch.single_row_summary(inventory.children),
        software=opt("installed_software", lambda d: ch.software_summary(d, rules, ids)),
        antivirus=opt("antivirus_product", lambda d: ch.distinct_names_summary(d, "av_reg")),
        firewall=opt("firewall_product", lambda d: ch.distinct_names_summary(d, "fw_reg")),
        services=opt("services", lambda d: ch.service_summary(d, rules, ids)),
    )


SUMMARY_NAMES = ("singles", "software", "antivirus", "firewall", "services")


# Columns each summary contributes, with the type used when the table is absent.
_SUMMARY_COLUMNS = {
    "singles": {"wu": "struct<auoptions0:string>",
                "bl": "struct<ProtectionStatus:string,EncryptionPercentage:string,"
                      "DriveLetter:string>",
                "ss": "struct<IsEnabled:string,IsSecure:string,WaitInterval:string>",
                "mac": "string", "has_update": "boolean", "has_bitlocker": "boolean",
                "has_screensaver": "boolean", "has_adapter": "boolean"},
    "software": {"app_list": "array<struct<name:string,version:string,description:string>>",
                 "av_names": "array<string>", "pm_names": "array<string>",
                 "software_rows": "bigint"},
    "antivirus": {"av_reg_names": "array<string>", "av_reg_rows": "bigint"},
    "firewall": {"fw_reg_names": "array<string>", "fw_reg_rows": "bigint"},
    "services": {"services": "array<struct<description:string,name:string,startType:string,"
                             "status:string>>",
                 "fw_status": "string", "service_rows": "bigint"},
}
_FLAGGED = {"software", "antivirus", "firewall", "services"}


def attach_children(pairs: DataFrame, summaries: ChildSummaries) -> DataFrame:
    """Left-join every supplied summary to the pairs on ``d_rid``.

    Adds ``has_<table>`` flags: true when the table was supplied and has rows for the
    device. For an absent table the summary columns are typed nulls. A pair whose device
    has no id matches nothing; such pairs are dealt out by a hash instead of their null id.
    """
    out = pairs
    for name, columns in _SUMMARY_COLUMNS.items():
        summary = getattr(summaries, name)
        if summary is None:
            out = out.withColumns({c: F.lit(False) if c.startswith("has_") else F.lit(None).cast(t)
                                   for c, t in columns.items()})
            if name in _FLAGGED:
                out = out.withColumn(f"has_{name}", F.lit(False))
            continue
        s = summary.withColumn(f"has_{name}", F.lit(True)) if name in _FLAGGED else summary
        key = F.coalesce(out["d_rid"], F.xxhash64(out["u_ord"], out["d_ord"]))
        out = out.join(s, (key == s["rid"]) & out["d_rid"].isNotNull(), "left").drop(s["rid"])
        flags = [c for c in s.columns if c.startswith("has_")]
        out = out.withColumns({f: F.coalesce(F.col(f), F.lit(False)) for f in flags})
    return out


def raw_record(records: DataFrame) -> DataFrame:
    """The raw merged record as written to the raw output.

    It holds the matched user row, the device row, the fields that the signals use of each
    single-row table's last row, and how many rows each many-row table has. The child rows
    themselves are written next to it, flat and keyed by ``resource_id`` (see
    ``raw_children``), so no record has to hold a device's whole software inventory.
    """
    return records.select(
        F.col("d_rid").alias("resource_id"),
        F.col("matched_by"),
        F.col("user"),
        F.col("device"),
        F.col("has_update").alias("has_windows_update"),
        F.col("has_bitlocker"),
        F.col("has_screensaver"),
        F.col("has_adapter").alias("has_network_adapter"),
        F.col("wu").alias("windows_update"),
        F.col("bl").alias("bitlocker"),
        F.col("ss").alias("screensaver"),
        F.col("mac").alias("mac_address"),
        F.coalesce(F.col("software_rows"), F.lit(0)).alias("installed_software_rows"),
        F.coalesce(F.col("service_rows"), F.lit(0)).alias("services_rows"),
        F.coalesce(F.col("av_reg_rows"), F.lit(0)).alias("antivirus_product_rows"),
        F.coalesce(F.col("fw_reg_rows"), F.lit(0)).alias("firewall_product_rows"),
    )


def raw_children(inventory: Inventory, records: DataFrame) -> dict[str, DataFrame]:
    """Per supplied child table, the rows attached to the records, id as ``resource_id``.

    Single-row tables give the attached (last) row per device; many-row tables give all
    rows of the matched devices. Each is a left semi join on the device ids of the records,
    so a device shared by several records appears once.
    """
    ids = records.select(F.col("d_rid").alias("_rid")).where(F.col("_rid").isNotNull())
    out = {}
    for spec in CHILD_TABLES:
        child = inventory.child(spec.name)
        if child is None:
            continue
        cols = Columns(child)
        rest = cols.passthrough(exclude=ID_SPELLINGS)
        keyed = cols.df.select(resource_id(cols).alias("_rid"), *rest,
                               arrival_order(cols.df).alias("_arrival"))
        kept = keyed.join(ids, "_rid", "left_semi")
        names = [c for c in keyed.columns if c not in ("_rid", "_arrival")]
        if spec.many:
            out[spec.name] = kept.select(F.col("_rid").alias("resource_id"), *names)
        else:
            out[spec.name] = (kept.groupBy("_rid")
                              .agg(F.max_by(F.struct(*names), F.col("_arrival")).alias("_row"))
                              .select(F.col("_rid").alias("resource_id"), "_row.*"))
    return out
