"""Named jobs over a folder of inventory tables: each takes (spark, tables_dir).

Every job reads the whole tables and returns a DataFrame. Jobs that write outputs
(run folders, exports, receipts) put them under the session's shared work folder
(``fleetcomply.session.work_dir``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcomply.config import DEFAULT_RULES, Rules
from fleetcomply.functions.rules import (
    external_id,
    is_antivirus_name,
    is_password_manager_name,
    personnel_id,
    platform_name,
    product_state_enabled,
    product_state_label,
    valid_serial,
)
from fleetcomply.functions.text import parse_flag
from fleetcomply.operators import children as ch
from fleetcomply.operators import gates, identity, periods, reports
from fleetcomply.operators import personnel as hr
from fleetcomply.operators.conform import (
    DEVICE_DOMAIN,
    DEVICE_USER,
    DIRECTORY_ID,
    MACHINE_NAME,
    SERIAL,
    conform_child,
    conform_devices,
    conform_users,
)
from fleetcomply.operators.matching import (
    match_by_account,
    match_by_machine,
    match_with_fallback,
    unmatched_devices,
    unmatched_users,
)
from fleetcomply.operators.scope import (
    device_ids,
    eligible,
    name_prefix_filter,
    scope_by_machine,
    scope_by_user,
)
from fleetcomply.operators.scope import scope_by_id as scope_rows_by_id
from fleetcomply.operators.signals import PAYLOAD_DDL, features, payload
from fleetcomply.operators.signals import sandbox_rewrite as rewrite_domain
from fleetcomply.operators.signals import test_overlay as overlay
from fleetcomply.plans.pipeline import RunOptions, RunResult, build_plan, execute, limit_users
from fleetcomply.session import checkpoint_dir, materialize, work_dir
from fleetcomply.sources import delivery
from fleetcomply.sources.preflight import preflight, source_tables
from fleetcomply.sources.registry import CHILD_NAMES, load_inventory, registry_rows
from fleetcomply.sources.sql import sql_query as run_sql
from fleetcomply.sources.tables import (
    Columns,
    arrival_order,
    read_raw,
    read_table,
    strip_internal,
)

# Signature lists under review: Defender no longer counts as antivirus, KeePassXC counts as a password manager.
PROPOSED_RULES = replace(
    DEFAULT_RULES, antivirus_signatures=tuple(s for s in DEFAULT_RULES.antivirus_signatures if s != "defender"),
    password_manager_signatures=(*DEFAULT_RULES.password_manager_signatures, "keepassxc"))
SANDBOX_DOMAINS = ("@corp.example", "@sandbox.corp.example")


def _run_dir(spark: SparkSession, kind: str) -> str:
    return f"{work_dir(spark)}/{kind}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-" \
           f"{uuid.uuid4().hex[:8]}"


def _plan(spark, tables_dir, **options):
    run = RunOptions(**options)
    inventory = load_inventory(spark, tables_dir, with_personnel=run.check_employment)
    return build_plan(inventory, run)


def _table_mode(spark, tables_dir):
    """Table mode without the employment check: every user row is matched."""
    return _plan(spark, tables_dir, check_employment=False)


def _execute(spark, tables_dir, *, transport=None, deliver_records=True, test_tag=False,
             **options) -> RunResult:
    checkpoint_dir(spark)
    plan = _plan(spark, tables_dir, **options)
    return execute(spark, plan, _run_dir(spark, "runs"), transport=transport,
                   deliver_records=deliver_records, test_tag=test_tag)


# ---------------------------------------------------------------- whole runs

def compliance_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full table-mode run with employment check; returns accepted payloads.

    Accepted records go through the pre-flight validating sink; a deployment passes its
    own transport to ``plans.pipeline.execute``.
    """
    result = _execute(spark, tables_dir, transport=delivery.ValidatingTransport())
    return result.accepted


def compliance_sync_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster-mode run: roster users, devices scoped by exact machine name."""
    result = _execute(spark, tables_dir, roster=True, transport=delivery.ValidatingTransport())
    return result.accepted


def compliance_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run that sends nothing: every payload with its rejection reason."""
    return _execute(spark, tables_dir, deliver_records=False).tagged


def compliance_test_push(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forced-pass run delivered only to a test sink; returns accepted payloads."""
    result = _execute(spark, tables_dir, test_overlay=True, test_tag=True,
                      transport=delivery.ValidatingTransport())
    return result.accepted


def deliver_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts of delivering the accepted records (validating sink)."""
    result = _execute(spark, tables_dir, transport=delivery.ValidatingTransport())
    return result.receipts


def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_summary(deliver_records(spark, tables_dir))


def delivery_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_errors(deliver_records(spark, tables_dir))


def run_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _execute(spark, tables_dir, deliver_records=False).funnel


# ---------------------------------------------------------------- sources

def table_scan(spark: SparkSession, tables_dir: str, table: str = "devices",
               predicate: str | None = None, limit: int | None = None) -> DataFrame:
    """A table with null tokens as null and internal columns dropped."""
    df = read_table(spark, tables_dir, table)
    if predicate:
        df = df.where(predicate)
    if limit:
        df = df.orderBy(arrival_order(df).asc_nulls_last()).limit(limit)
    return df


def sql_query(spark: SparkSession, tables_dir: str,
              statement: str = "SELECT Operating_System_Name_and0 AS os, count(*) AS devices "
                               "FROM devices GROUP BY Operating_System_Name_and0") -> DataFrame:
    return run_sql(spark, tables_dir, statement)


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "users")


def strip_internal_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strip_internal(read_raw(spark, tables_dir, "devices"))


def registry_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    inventory = load_inventory(spark, tables_dir, with_personnel=False)
    ids = device_ids(conform_devices(inventory.devices)).select(
        F.col("rid").alias("resource_id"))
    return registry_rows(spark, inventory, ids)


def source_preflight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source table before a run: is it there, and how many rows are repeated, unattributable or old?"""
    return preflight(spark, source_tables(spark, tables_dir))


def limit_user_rows(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    return limit_users(read_table(spark, tables_dir, "users"), n)


# ---------------------------------------------------------------- conforming and scope

def _devices(spark, tables_dir):
    return conform_devices(read_table(spark, tables_dir, "devices"))


def _users(spark, tables_dir):
    return conform_users(read_table(spark, tables_dir, "users"))


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = Columns(read_table(spark, tables_dir, "devices"))
    return cols.df.select(
        cols.col("_ord").alias("_ord"),
        cols.first_non_empty(MACHINE_NAME).alias("machine_name"),
        cols.first_non_empty(DEVICE_USER).alias("user_name"),
        cols.first_non_empty(DEVICE_DOMAIN).alias("user_domain"),
        cols.first_non_empty(SERIAL).alias("serial"),
        cols.first_non_empty(DIRECTORY_ID).alias("directory_id"))


def resource_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for name in ("devices",) + CHILD_NAMES:
        df = conform_child(read_table(spark, tables_dir, name), {})
        part = df.select(F.lit(name).alias("table"), "_ord", F.col("rid").alias("resource_id"))
        out = part if out is None else out.unionByName(part)
    return out


def eligible_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eligible(_devices(spark, tables_dir)).select(
        F.col("d_ord").alias("_ord"), F.col("d_rid").alias("ResourceID"))


def name_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_prefix_filter(_devices(spark, tables_dir)).select(
        F.col("d_ord").alias("_ord"), F.col("d_rid").alias("ResourceID"),
        F.col("d_netbios").alias("Netbios_Name0"))


def _scoped(spark, tables_dir):
    return name_prefix_filter(scope_by_user(_devices(spark, tables_dir), _users(spark, tables_dir)))


def scope_devices_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_by_user(_devices(spark, tables_dir), _users(spark, tables_dir)).select(
        F.col("d_ord").alias("_ord"), F.col("d_rid").alias("ResourceID"),
        F.col("device.user_name0").alias("user_name0"))


def scope_devices_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_by_machine(_devices(spark, tables_dir), _users(spark, tables_dir)).select(
        F.col("d_ord").alias("_ord"), F.col("d_rid").alias("ResourceID"),
        F.col("d_netbios").alias("Netbios_Name0"))


def scope_software_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = device_ids(_scoped(spark, tables_dir))
    return scope_rows_by_id(read_table(spark, tables_dir, "installed_software"), ids)


def active_user_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = _users(spark, tables_dir)
    kept = hr.active_users(users, read_table(spark, tables_dir, "personnel"))
    return kept.select(F.col("u_ord").alias("_ord"), F.col("user.ResourceID").alias("ResourceID"),
                       F.col("u_email").alias("email"), "employment_status")


def status_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.status_lookup(_users(spark, tables_dir), read_table(spark, tables_dir, "personnel"))


def personnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hr.personnel_counts(_users(spark, tables_dir), read_table(spark, tables_dir, "personnel"))


# ---------------------------------------------------------------- matching

def _pair_columns(df: DataFrame, *extra) -> DataFrame:
    return df.select(F.col("u_ord").alias("user_ord"), F.col("d_ord").alias("device_ord"),
                     F.col("d_rid").alias("resource_id"), *extra)


def machine_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pair_columns(match_by_machine(_users(spark, tables_dir), _scoped(spark, tables_dir)))


def account_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pair_columns(match_by_account(_users(spark, tables_dir), _scoped(spark, tables_dir)))


def fallback_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pair_columns(match_with_fallback(_users(spark, tables_dir),
                                             _scoped(spark, tables_dir)), "matched_by")


def unmatched_device_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    scoped = _scoped(spark, tables_dir)
    return unmatched_devices(scoped, match_with_fallback(_users(spark, tables_dir), scoped))


def users_without_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    missing = unmatched_users(_users(spark, tables_dir), _scoped(spark, tables_dir))
    return missing.select(F.col("u_ord").alias("user_ord"), F.col("u_name").alias("user_name0"),
                          "reason")


def _last_raw(spark, tables_dir, table, fields):
    rows = ch.keyed(read_table(spark, tables_dir, table), {f: (f,) for f in fields})
    return ch.last_per_key(rows, list(fields), "_last").select(
        "rid", *[F.col(f"_last.{f}").alias(f) for f in fields])


def attach_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = match_with_fallback(_users(spark, tables_dir), _scoped(spark, tables_dir))
    out = _pair_columns(pairs)
    for table, fields in (("windows_update", ("auoptions0",)),
                          ("bitlocker", ("ProtectionStatus", "EncryptionPercentage",
                                         "DriveLetter")),
                          ("screensaver", ("IsEnabled", "IsSecure", "WaitInterval")),
                          ("network_adapter", ("MACAddress0",))):
        last = _last_raw(spark, tables_dir, table, fields)
        out = out.join(last, out["resource_id"] == last["rid"], "left").drop("rid")
    return out


def attach_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record, the raw item names of each many-row child in arrival order.

    This view holds a device's whole list in one row by definition; the compliance run
    itself never builds it (it keeps distinct items and flat child outputs).
    """
    pairs = match_with_fallback(_users(spark, tables_dir), _scoped(spark, tables_dir))
    out = _pair_columns(pairs)
    for table, field, alias in (("installed_software", "product_name_0", "software"),
                                ("services", "Name", "services"),
                                ("antivirus_product", "display_name0", "antivirus"),
                                ("firewall_product", "display_name0", "firewall")):
        pages = ch.paged_rows(ch.keyed(read_table(spark, tables_dir, table), {"v": (field,)}), ["v"],
                              pairs.select(F.col("d_rid").alias("rid")).where("rid IS NOT NULL"))
        in_order = F.sort_array(F.collect_list(F.struct("page", F.col("rows")["v"].alias("v"))))
        lists = pages.groupBy("rid").agg(F.flatten(in_order["v"]).alias(alias))
        out = (out.join(lists, out["resource_id"] == lists["rid"], "left").drop("rid")
               .withColumn(alias, F.coalesce(F.col(alias), F.array().cast("array<string>"))))
    return out


def nest_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every child row of the matched devices, nested in pages: table, resource_id, page, rows.

    With the user and device rows of the raw output, these pages are a device's whole raw record.
    """
    matched = match_with_fallback(_users(spark, tables_dir), _scoped(spark, tables_dir)).select(
        F.col("d_rid").alias("rid"))
    out = None
    for name, child in load_inventory(spark, tables_dir, with_personnel=False).children.items():
        if child is not None:
            pages = ch.nested_pages(child, matched).select(F.lit(name).alias("table"), "resource_id", "page", "rows")
            out = pages if out is None else out.unionByName(pages)
    return out


def merged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _table_mode(spark, tables_dir)
    r = plan.records
    return r.select(
        F.col("u_ord").alias("user_ord"), F.col("d_ord").alias("device_ord"),
        F.col("d_rid").alias("resource_id"), "matched_by",
        F.col("has_update").alias("has_windows_update"),
        F.col("has_bitlocker"), F.col("has_screensaver"),
        F.col("has_adapter").alias("has_network_adapter"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(a) for c, a in (
            ("software_rows", "software_rows"), ("service_rows", "service_rows"),
            ("av_reg_rows", "antivirus_rows"), ("fw_reg_rows", "firewall_rows"))])


# ---------------------------------------------------------------- per-device aggregates

def last_bitlocker_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "bitlocker")
    keep = [c for c in df.columns if c != "ResourceID"]
    return (df.where(F.col("ResourceID").isNotNull()).groupBy("ResourceID")
            .agg(F.max_by(F.struct(*keep), arrival_order(df)).alias("_last"))
            .select("ResourceID", *[F.col(f"_last.{c}").alias(c) for c in keep]))


def collect_service_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = ("Name", "Status", "Description", "StartType")
    rows = ch.keyed(read_table(spark, tables_dir, "services"), {f: (f,) for f in fields})
    return ch.ordered_list(rows, list(fields), "rows").withColumnRenamed("rid", "ResourceID")


def _software(spark, tables_dir):
    return read_table(spark, tables_dir, "installed_software")


def app_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.software_summary(_software(spark, tables_dir)).select(
        F.col("rid").alias("resource_id"), F.col("app_list").alias("apps"))


def detect_antivirus_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = ch.software_summary(_software(spark, tables_dir))
    return s.select(F.col("rid").alias("resource_id"), (F.size("av_names") > 0).alias("found"),
                    F.col("av_names").alias("names"))


def registered_antivirus(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = ch.distinct_names_summary(read_table(spark, tables_dir, "antivirus_product"), "av")
    return s.select(F.col("rid").alias("ResourceID"), F.lit(True).alias("present"),
                    F.col("av_names").alias("names"))


def av_state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.av_state_distribution(_scoped(spark, tables_dir),
                                         read_table(spark, tables_dir, "antivirus_product"))


def top_av_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_av_states(av_state_distribution(spark, tables_dir))


# ---------------------------------------------------------------- rules over distinct values

def signature_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = (_software(spark, tables_dir).select("product_name_0")
             .where(F.col("product_name_0").isNotNull()).distinct())
    return names.select("product_name_0",
                        is_antivirus_name(F.col("product_name_0")).alias("antivirus"),
                        is_password_manager_name(F.col("product_name_0")).alias("password_manager"))


def parse_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = read_table(spark, tables_dir, "devices")
    values = (d.select(F.col("disable_windows_update_access").alias("value"))
              .unionByName(d.select(F.col("do_not_connect_to_wu_locations").alias("value")))
              .distinct())
    return values.select("value", parse_flag(F.col("value")).alias("flag"))


def decode_product_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = read_table(spark, tables_dir, "antivirus_product").select("product_state0").distinct()
    return states.select("product_state0",
                         product_state_enabled(F.col("product_state0")).alias("enabled"),
                         product_state_label(F.col("product_state0")).alias("label"))


def platform_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    os_names = (_devices(spark, tables_dir).select(F.col("d_os").alias("os_name")).distinct())
    return os_names.select("os_name", platform_name(F.col("os_name")).alias("platform"))


def valid_serials(spark: SparkSession, tables_dir: str) -> DataFrame:
    serials = _devices(spark, tables_dir).select(F.col("d_serial").alias("serial")).distinct()
    return serials.select("serial", valid_serial(F.col("serial")).alias("valid_serial"))


def personnel_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _users(spark, tables_dir).select(
        F.col("u_ord").alias("user_ord"), personnel_id(F.col("u_principal")).alias("personnelId"))


def external_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _devices(spark, tables_dir)
    return d.select(F.col("d_ord").alias("device_ord"),
                    external_id(valid_serial(F.col("d_serial")), F.col("d_directory"),
                                F.col("d_rid")).alias("externalId"))


def device_descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _devices(spark, tables_dir).select(
        F.col("d_ord").alias("device_ord"), F.col("d_machine").alias("alias"),
        F.col("d_model").alias("model"),
        F.coalesce(F.col("d_build"), F.lit("Unknown")).alias("platformVersion"))


# ---------------------------------------------------------------- signals per record

def _features(spark, tables_dir):
    plan = _table_mode(spark, tables_dir)
    return features(plan.records, plan.has_services)


def device_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir)


def _signal(spark, tables_dir, *cols):
    return _features(spark, tables_dir).select("user_ord", "device_ord", *cols)


def antivirus_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal(spark, tables_dir, F.col("antivirus_enabled").alias("antivirusEnabled"),
                   F.col("antivirus_apps").alias("antivirusApps"))


def antivirus_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal(spark, tables_dir, "antivirus_apps")


def password_manager_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal(spark, tables_dir, F.col("pm_enabled").alias("passwordManagerEnabled"),
                   F.col("pm_apps").alias("passwordManagerApps"))


def auto_update_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal(spark, tables_dir, F.col("au_enabled").alias("autoUpdateEnabled"),
                   F.col("au_explanation").alias("autoUpdateExplanation"))


def encryption_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = _table_mode(spark, tables_dir)
    d = payload(plan.records, plan.has_services, keep=("u_ord", "d_ord"))
    e = F.col("encryptionExplanation.bootPartitionEncryptionDetails")
    return d.select(F.col("u_ord").alias("user_ord"), F.col("d_ord").alias("device_ord"),
                    "encryptionEnabled",
                    e["partitionFileVault2Percent"].alias("percent"),
                    e["partitionFileVault2State"].alias("state"),
                    e["partitionName"].alias("partition"))


def screen_lock_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal(spark, tables_dir, F.col("sl_enabled").alias("screenLockEnabled"),
                   F.col("sl_explanation").alias("screenLockExplanation"),
                   F.col("sl_time").alias("screenLockTime"))


def firewall_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal(spark, tables_dir, F.col("fw_enabled").alias("firewallEnabled"),
                   F.col("fw_explanation").alias("firewallExplanation"))


def service_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal(spark, tables_dir, F.col("windows_services").alias("windowsServices"))


def mac_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signal(spark, tables_dir, F.col("mac_address").alias("macAddress"))


def minimum_compliance_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Antivirus, password manager and auto-update per record from four tables only."""
    inventory = load_inventory(spark, tables_dir, with_personnel=False,
                               include=("windows_update", "installed_software"))
    plan = build_plan(inventory, RunOptions(check_employment=False))
    f = plan.payloads()
    return f.select("personnelId", "externalId", "antivirusEnabled", "passwordManagerEnabled",
                    "autoUpdateEnabled")


# ---------------------------------------------------------------- payloads and gates

def device_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table_mode(spark, tables_dir).payloads()


def test_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlay(device_payload(spark, tables_dir))


def sandbox_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rewrite_domain(device_payload(spark, tables_dir), *SANDBOX_DOMAINS)


def _gated(spark, plan):
    """Payloads with their rejection reasons, over records stored once: the last gate reads them twice."""
    return plan.tagged(materialize(plan.records, _run_dir(spark, "records")))


def _tagged(spark, tables_dir):
    return _gated(spark, _table_mode(spark, tables_dir))


def gate_personnel_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.rejected_by(_tagged(spark, tables_dir), "missing_personnelId")


def gate_app_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.rejected_by(_tagged(spark, tables_dir), "empty_applist")


def gate_external_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.rejected_by(_tagged(spark, tables_dir), "missing_externalId")


def gate_duplicate_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.rejected_by(_tagged(spark, tables_dir), "duplicate_externalId")


def accepted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.accepted(_tagged(spark, tables_dir))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gates.rejected(_tagged(spark, tables_dir))


def duplicate_external_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = _table_mode(spark, tables_dir).payloads()
    return gates.duplicate_ids(payloads.withColumn("_pre", gates.first_three_reasons()))


# ---------------------------------------------------------------- fleet reports

def _accepted_run(spark, tables_dir):
    """The accepted rows of a full table-mode run without its outputs."""
    return gates.accepted(_gated(spark, _plan(spark, tables_dir)))


def fleet_compliance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fleet_compliance_summary(_accepted_run(spark, tables_dir))


def _accepted_with_antivirus_inputs(spark, tables_dir):
    """Accepted payloads of a full run, with the record columns that decide on antivirus."""
    plan = _plan(spark, tables_dir)
    records = materialize(plan.records, _run_dir(spark, "records"))
    return gates.accepted(gates.tag_rejections(payload(records, plan.has_services, keep=reports.ANTIVIRUS_INPUTS)))


def unconfirmed_antivirus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted devices whose antivirus is registered but not known to be enabled."""
    return reports.unconfirmed_antivirus(_accepted_with_antivirus_inputs(spark, tables_dir),
                                         read_table(spark, tables_dir, "antivirus_product"))


def rule_change_preview(spark: SparkSession, tables_dir: str, new: Rules = PROPOSED_RULES) -> DataFrame:
    """Whose verdict would change under new signature lists, and through which products."""
    return reports.rule_change_preview(_accepted_with_antivirus_inputs(spark, tables_dir), _software(spark, tables_dir), new)


def user_compliance_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_compliance_rollup(_accepted_run(spark, tables_dir))


def app_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.app_count_quantiles(_accepted_run(spark, tables_dir))


def software_install_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.software_install_counts(_devices(spark, tables_dir), _software(spark, tables_dir))


def software_devices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.software_devices_approx(_devices(spark, tables_dir), _software(spark, tables_dir))


def software_version_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, devices on another version than the most common one."""
    return reports.software_version_drift(_software(spark, tables_dir))


def software_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two security products: devices with both, or with one only. Finds doubled tools and unfinished replacements."""
    return reports.software_overlap(_devices(spark, tables_dir), _software(spark, tables_dir))


def encryption_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each drive was unencrypted, to judge what was exposed if the device was lost."""
    return periods.encryption_gaps(read_table(spark, tables_dir, "bitlocker"))


def eligible_device_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.eligible_device_exclusions(_devices(spark, tables_dir))


def placeholder_serial_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.placeholder_serial_report(_devices(spark, tables_dir))


def child_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    inventory = load_inventory(spark, tables_dir, with_personnel=False)
    return reports.child_coverage(spark, _scoped(spark, tables_dir), inventory.children)


def device_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.identity_clusters(_devices(spark, tables_dir),
                                      read_table(spark, tables_dir, "network_adapter"),
                                      _run_dir(spark, "identity"))



def department_compliance_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user department, accepted devices missing each signal (full table-mode run)."""
    plan = _plan(spark, tables_dir)
    tagged = gates.tag_rejections(payload(plan.records, plan.has_services, keep=("user",)))
    return reports.department_compliance_gaps(tagged.where(F.col("rejection_reason").isNull()))


def stale_inventory_report(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Per child table, scoped devices whose newest scan is over ``days`` days behind."""
    inventory = load_inventory(spark, tables_dir, with_personnel=False)
    return reports.stale_inventory(_scoped(spark, tables_dir), inventory.children, days)


def stale_scan_report(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """The devices behind ``stale_inventory_report``: one row per child table and stale device."""
    inventory = load_inventory(spark, tables_dir, with_personnel=False)
    return reports.stale_scans(_scoped(spark, tables_dir), inventory.children, days)


def leaver_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices to recover or lock: used by a former employee and by no current staff."""
    pairs = match_with_fallback(_users(spark, tables_dir), _scoped(spark, tables_dir))
    return hr.leaver_devices(pairs, read_table(spark, tables_dir, "personnel"))


# ---------------------------------------------------------------- the log of earlier deliveries


def service_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the compliance service was in trouble, for how long, and how much traffic it hit."""
    return periods.service_outages(read_table(spark, tables_dir, "service_attempts"))
