"""Diagnostic and fleet reports over the run's frames.

All are grouped aggregations (combined map-side, so hot groups cost one partial row per
task) or approximate sketches; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcomply.config import DEFAULT_RULES, Rules
from fleetcomply.functions.rules import matches_signatures, product_state_enabled, product_state_label, valid_serial
from fleetcomply.functions.text import non_empty, strip
from fleetcomply.operators.conform import EXCLUSION_REASONS, conform_child
from fleetcomply.operators.scope import device_id_set, device_ids
from fleetcomply.operators.signals import sensor_present

NO_NAME = "(no name)"
SIX_SIGNALS = ("antivirusEnabled", "passwordManagerEnabled", "autoUpdateEnabled",
               "firewallEnabled", "encryptionEnabled", "screenLockEnabled")
CORE_SIGNALS = SIX_SIGNALS[:3]


def av_state_distribution(scoped: DataFrame, antivirus: DataFrame | None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows of registered antivirus products of scoped devices per (name, raw state).

    Scoped devices count whether matched or not; each product row counts once.
    """
    schema = "display_name string, product_state string, rows bigint, decode string"
    if antivirus is None:
        return scoped.sparkSession.createDataFrame([], schema)
    ids = device_id_set(scoped)
    rows = conform_child(antivirus, {"name": ("display_name0",), "state": ("product_state0",)})
    per_device = (rows.where(F.col("rid").isNotNull())
                  .select("rid", F.coalesce(non_empty(F.col("name")), F.lit(NO_NAME))
                          .alias("display_name"), F.col("state").alias("product_state"))
                  .groupBy("rid", "display_name", "product_state")
                  .agg(F.count(F.lit(1)).alias("rows")))
    return (per_device.join(ids, "rid", "left_semi")
            .groupBy("display_name", "product_state").agg(F.sum("rows").alias("rows"))
            .withColumn("decode", product_state_label(F.col("product_state"), rules)))


def top_av_states(distribution: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` most frequent (name, state) rows with rank, and how many are not shown.

    Ties break by name, then state with null first. The distribution has one row per
    distinct (name, state), so the top-k and the total count are small aggregations.
    """
    order = [F.col("rows").desc(), F.col("display_name").asc(),
             F.col("product_state").asc_nulls_first()]
    top = distribution.orderBy(*order).limit(n)
    total = distribution.agg(F.count(F.lit(1))).scalar()
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.select("rank", "display_name", "product_state", "rows", "decode",
                          F.greatest(total - F.lit(n), F.lit(0)).alias("others"))
            .orderBy("rank"))


def eligible_device_exclusions(devices_c: DataFrame) -> DataFrame:
    """Device rows counted by the first eligibility test they fail."""
    counts = (devices_c.where(F.col("d_exclusion").isNotNull())
              .groupBy(F.col("d_exclusion").alias("reason"))
              .agg(F.count(F.lit(1)).alias("devices")))
    order = F.array(*[F.lit(r) for r in EXCLUSION_REASONS])
    return counts.orderBy(F.array_position(order, F.col("reason")))


def placeholder_serial_report(devices_c: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Device rows per placeholder or blank serial (stripped, lower-cased)."""
    bad = devices_c.where(F.col("d_serial").isNotNull()
                          & valid_serial(F.col("d_serial"), rules).isNull())
    return (bad.groupBy(F.lower(strip(F.col("d_serial"))).alias("placeholder"))
            .agg(F.count(F.lit(1)).alias("devices")))


def fleet_compliance_summary(accepted: DataFrame) -> DataFrame:
    """Per platform: devices, and how many pass each signal and all six (null is not a pass)."""
    passes = {s: F.coalesce(F.col(s), F.lit(False)) for s in SIX_SIGNALS}
    all_six = F.lit(True)
    for p in passes.values():
        all_six = all_six & p
    names = ("antivirus", "password_manager", "auto_update", "firewall", "encryption",
             "screen_lock")
    return accepted.groupBy("platformName").agg(
        F.count(F.lit(1)).alias("devices"),
        *[F.count_if(passes[s]).alias(n) for s, n in zip(SIX_SIGNALS, names)],
        F.count_if(all_six).alias("all_six"))


ANTIVIRUS_INPUTS = ("d_rid", "d_sense", "av_names", "av_reg_names", "av_reg_rows")


def unconfirmed_antivirus(accepted: DataFrame, antivirus: DataFrame) -> DataFrame:
    """Accepted devices that count as protected only by registered products, none known to be enabled.

    ``accepted`` has the payload fields and the record columns ``ANTIVIRUS_INPUTS``. ``state`` is
    ``DISABLED`` if that is known of all the device's products, else ``UNKNOWN``.
    """
    rows = conform_child(antivirus, {"state": ("product_state0",)}).where("rid IS NOT NULL")
    enabled = product_state_enabled(F.col("state"))
    states = rows.groupBy("rid").agg(F.max(F.coalesce(enabled, F.lit(False))).alias("on"),
                                     F.min(F.coalesce(~enabled, F.lit(False))).alias("off"))
    no_other_sign = (F.coalesce(F.size("av_names"), F.lit(0)) <= 0) & ~sensor_present(F.col("d_sense"))
    return (accepted.where(no_other_sign & (F.col("av_reg_rows") > 0)).join(states, F.col("d_rid") == F.col("rid")).where(~F.col("on"))
            .select("externalId", "personnelId", "alias", F.coalesce("av_reg_names", F.array().cast("array<string>")).alias("products"),
                    F.when(F.col("off"), F.lit("DISABLED")).otherwise(F.lit("UNKNOWN")).alias("state")))


def rule_change_preview(accepted: DataFrame, software: DataFrame, new: Rules, present: Rules = DEFAULT_RULES) -> DataFrame:
    """Accepted devices whose antivirus or password-manager verdict would change under ``new`` signature lists.

    ``products`` are the device's installed names that only one of the two lists matches.
    ``accepted`` has the payload fields and the record columns ``ANTIVIRUS_INPUTS``.
    """
    names = conform_child(software, {"name": ("product_name_0",)}).where("rid IS NOT NULL").select("rid", "name")
    registered = sensor_present(F.col("d_sense")) | F.coalesce(F.col("av_reg_rows") > 0, F.lit(False))
    parts = []
    for signal, field, other in (("antivirusEnabled", "antivirus_signatures", registered),
                                 ("passwordManagerEnabled", "password_manager_signatures", F.lit(False))):
        matched = names.withColumns({"old": matches_signatures(F.col("name"), getattr(present, field)),
                                     "new": matches_signatures(F.col("name"), getattr(new, field))}).where("old OR new")
        devices = matched.groupBy("rid").agg(
            F.max("old").alias("old"), F.max("new").alias("new"),
            F.sort_array(F.collect_set(F.when(F.col("old") != F.col("new"), F.col("name")))).alias("products")).where("old != new")
        parts.append(accepted.where(~other).join(devices, F.col("d_rid") == F.col("rid")).select(
            "externalId", "personnelId", F.lit(signal).alias("signal"), F.col("old").alias("enabled_before"),
            F.col("new").alias("enabled_after"), "products"))
    return parts[0].unionByName(parts[1])


def user_compliance_rollup(accepted: DataFrame) -> DataFrame:
    """Per personnelId: devices, devices meeting the core three and all six signals."""
    def all_true(names):
        cond = F.lit(True)
        for s in names:
            cond = cond & F.coalesce(F.col(s), F.lit(False))
        return cond

    return accepted.groupBy("personnelId").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if(all_true(CORE_SIGNALS)).alias("core_compliant"),
        F.count_if(all_true(SIX_SIGNALS)).alias("fully_compliant"))


def app_count_quantiles(accepted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of the app-list length per platform.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches map-side;
    ``accuracy`` 10000 bounds the rank error to 1/10000 of the group's rows.
    """
    n = F.size("appList").cast("bigint")
    return accepted.groupBy("platformName").agg(
        F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy).alias("_q")
    ).select("platformName", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def known_software_items(devices_c: DataFrame, software: DataFrame) -> DataFrame:
    """(rid, name, version, rows) of software on known device ids, non-empty names only.

    Rows are reduced to one per (device, name, version) before the device-id join, so a
    device holding a large share of all rows reaches the join as its distinct items.
    """
    rows = conform_child(software, {"name": ("product_name_0",), "version": ("product_version_0",)})
    items = (rows.where(F.col("rid").isNotNull() & non_empty(F.col("name")).isNotNull())
             .groupBy("rid", "name", "version").agg(F.count(F.lit(1)).alias("rows")))
    return items.join(device_ids(devices_c), "rid", "left_semi")


def software_install_counts(devices_c: DataFrame, software: DataFrame) -> DataFrame:
    """Per non-empty product name: distinct devices, rows and distinct non-empty versions.

    All three come from the per-(device, name, version) items, grouped by name; the
    distinct counts are pre-aggregations on (name, device) and (name, version), so a
    popular product spreads across tasks by its second key.
    """
    items = known_software_items(devices_c, software)
    installs = items.groupBy("name").agg(F.sum("rows").alias("installs"))
    devices = (items.select("name", "rid").distinct().groupBy("name")
               .agg(F.count(F.lit(1)).alias("devices")))
    versions = (items.where(non_empty(F.col("version")).isNotNull())
                .select("name", "version").distinct().groupBy("name")
                .agg(F.count(F.lit(1)).alias("versions")))
    return (installs.join(devices, "name").join(versions, "name", "left")
            .select(F.col("name").alias("product_name"), "devices", "installs",
                    F.coalesce(F.col("versions"), F.lit(0)).alias("versions")))


def software_devices_approx(devices_c: DataFrame, software: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per product name (HyperLogLog++, ``rsd`` relative error)."""
    items = known_software_items(devices_c, software)
    return items.groupBy(F.col("name").alias("product_name")).agg(
        F.approx_count_distinct("rid", rsd).cast("double").alias("devices_approx"))


def software_version_drift(software: DataFrame) -> DataFrame:
    """Per product, the version most devices have, and how many devices lack it.

    Only rows with a device id, a name and a known version count; of equally common versions
    the first in code point order is taken. Rows are reduced to one per (device, name, version)
    first. A product's versions are then counted in a frame of their own, with one row for each
    version, so that a product found everywhere is spread over tasks by version.
    """
    rows = conform_child(software, {"name": ("product_name_0",), "version": ("product_version_0",)})
    known = F.col("rid").isNotNull() & (F.col("name") != "") & ~F.col("version").isin("", "Unknown")
    items = rows.where(known).select("rid", "name", "version").distinct()
    holders = items.groupBy("name", "version").agg(F.count(F.lit(1)).alias("holders"))
    versions = holders.groupBy(F.col("name").alias("product_name")).agg(
        F.min(F.struct((-F.col("holders")).alias("n"), "version")).alias("top"),
        F.count(F.lit(1)).alias("versions"))
    devices = items.select("name", "rid").distinct().groupBy("name").agg(F.count(F.lit(1)).alias("devices"))
    return versions.join(devices, versions["product_name"] == devices["name"]).select(
        "product_name", F.col("top.version").alias("common_version"), "versions", "devices",
        (F.col("devices") + F.col("top.n")).alias("drifted_devices"))


def software_overlap(devices_c: DataFrame, software: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For every two products of a signature list: devices with both, only the first, only the second.

    The devices of a product are kept as bitmaps of 64 device ids, so two products are compared
    by bitmap, not by device. Products no device has together are listed with ``both`` 0.
    """
    names = conform_child(software, {"name": ("product_name_0",)}).select("rid", "name").where("rid IS NOT NULL").distinct()
    lists = F.array(*[F.when(matches_signatures(F.col("name"), signatures), F.lit(title)) for title, signatures in (
        ("antivirus", rules.antivirus_signatures), ("password_manager", rules.password_manager_signatures))])
    known = (names.withColumn("list", F.explode(F.array_compact(lists)))
             .join(device_ids(devices_c), "rid", "left_semi"))
    maps = known.groupBy("list", "name", F.shiftright("rid", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(rid & 63 AS int))")).alias("bits"))
    a, b = maps.toDF("list", "product_a", "word", "bits_a"), maps.toDF("list", "product_b", "word", "bits_b")
    both = (a.join(b, ["list", "word"]).where("product_a < product_b").groupBy("list", "product_a", "product_b")
            .agg(F.sum(F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b")))).alias("both")))
    totals = maps.groupBy("list", "name").agg(F.sum(F.bit_count("bits")).alias("devices"))
    pairs = (totals.toDF("list", "product_a", "devices_a").join(totals.toDF("list", "product_b", "devices_b"), "list")
             .where("product_a < product_b").join(both, ["list", "product_a", "product_b"], "left"))
    shared = F.coalesce("both", F.lit(0))
    return pairs.select("list", "product_a", "product_b", shared.alias("both"), (F.col("devices_a") - shared).alias("only_a"),
                        (F.col("devices_b") - shared).alias("only_b"))


def child_coverage(spark, scoped: DataFrame, children: dict[str, DataFrame | None]) -> DataFrame:
    """Per child table: scoped device ids with at least one row, and without."""
    ids = device_id_set(scoped)
    parts = []
    for name, df in children.items():
        if df is None:
            present = ids.limit(0).select("rid")
        else:
            present = conform_child(df, {}).select("rid").where(F.col("rid").isNotNull()).distinct()
        flagged = ids.join(present.withColumn("_has", F.lit(True)), "rid", "left")
        parts.append(flagged.agg(
            F.count_if(F.col("_has").isNotNull()).alias("with_rows"),
            F.count_if(F.col("_has").isNull()).alias("without_rows"),
        ).select(F.lit(name).alias("table"), "with_rows", "without_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def department_compliance_gaps(accepted_with_user: DataFrame) -> DataFrame:
    """Per user department: accepted devices and how many miss each signal.

    A signal that is false or unknown (null) counts as missed. Input: accepted payloads
    with the matched user row in column ``user``.
    """
    misses = {s: ~F.coalesce(F.col(s), F.lit(False)) for s in SIX_SIGNALS}
    names = ("antivirus", "password_manager", "auto_update", "firewall", "encryption",
             "screen_lock")
    any_miss = F.lit(False)
    for m in misses.values():
        any_miss = any_miss | m
    return accepted_with_user.groupBy(F.col("user.department0").alias("department")).agg(
        F.count(F.lit(1)).alias("devices"),
        *[F.count_if(misses[s]).alias(f"missing_{n}") for s, n in zip(SIX_SIGNALS, names)],
        F.count_if(any_miss).alias("not_fully_compliant"))


def stale_inventory(scoped: DataFrame, children: dict[str, DataFrame | None],
                    days: int = 30) -> DataFrame:
    """Per child table: scoped devices with rows, and those whose newest scan is stale.

    A device is stale in a table when its newest ``timestamp0`` there is more than
    ``days`` days older than the newest ``timestamp0`` of the whole table. Each table is
    reduced to one row per device (map-side combined) before the scoped-id join; the
    table-wide newest scan is a scalar subquery.
    """
    ids = device_id_set(scoped)
    parts = []
    for name, df in children.items():
        if df is None or "timestamp0" not in df.columns:
            continue
        rows = _child_scans(df)
        newest = rows.groupBy("rid").agg(F.max("ts").alias("newest"))
        scoped_newest = newest.join(ids, "rid", "left_semi")
        table_newest = df.agg(F.max("timestamp0")).scalar()
        flagged = scoped_newest.withColumn(
            "stale", F.col("newest") < table_newest - F.make_interval(days=F.lit(days)))
        parts.append(flagged.agg(
            F.count(F.lit(1)).alias("devices_with_rows"),
            F.count_if(F.col("stale")).alias("stale_devices"),
            F.min("newest").alias("oldest_newest_scan"),
        ).select(F.lit(name).alias("table"), "devices_with_rows", "stale_devices",
                 "oldest_newest_scan"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_scans(scoped: DataFrame, children: dict[str, DataFrame | None], days: int = 30) -> DataFrame:
    """Per child table, the scoped devices whose newest scan is more than ``days`` days old.

    Age is measured back from the newest scan of the whole table. Each table is reduced to
    one row per device (map-side combined) before the scoped-id join.
    """
    ids, day = device_ids(scoped), 24 * 3600 * 1_000_000
    parts = []
    for name, df in children.items():
        if df is None or "timestamp0" not in df.columns:
            continue
        newest = (_child_scans(df).groupBy("rid").agg(F.max("ts").cast("timestamp").alias("newest_scan"))
                  .join(ids, "rid", "left_semi"))
        latest = df.agg(F.max("timestamp0").cast("timestamp")).scalar()
        parts.append(newest.withColumn("age", F.unix_micros(latest) - F.unix_micros("newest_scan"))
                     .where(F.col("age") > days * day)
                     .select(F.lit(name).alias("table"), F.col("rid").alias("resource_id"), "newest_scan",
                             F.floor(F.col("age") / day).cast("bigint").alias("days_old")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _child_scans(child: DataFrame) -> DataFrame:
    """(rid, ts): the device id and scan time of every child row with an id."""
    from fleetcomply.operators.conform import resource_id
    from fleetcomply.sources.tables import Columns

    cols = Columns(child)
    return (cols.df.select(resource_id(cols).alias("rid"), cols.col("timestamp0").alias("ts"))
            .where(F.col("rid").isNotNull()))
