"""The six security signals and the 24-field compliance payload.

Input is a merged-records frame (pairs with attached child summaries, see
``records.attach_children``). Every signal is a native Column expression, evaluated
in the same projection as the payload, so this stage adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcomply.config import (
    DEFAULT_RULES,
    TEST_OVERLAY_APPS,
    TEST_OVERLAY_LOCK_MINUTES,
    TEST_OVERLAY_LOCK_TEXT,
    TEST_OVERLAY_PARTITION,
    TEST_OVERLAY_PERCENT,
    TEST_OVERLAY_STATE,
    TEST_OVERLAY_UPDATE_TEXT,
    Rules,
)
from fleetcomply.functions.rules import (
    external_id,
    personnel_id,
    platform_name,
    update_option_text,
    valid_serial,
)
from fleetcomply.functions.text import first_non_empty, is_blank, parse_flag, parse_int, strip

PAYLOAD_DDL = (
    "personnelId string, serialNumber string, alias string, externalId string, model string, "
    "macAddress string, platformName string, platformVersion string, "
    "antivirusEnabled boolean, antivirusExplanation struct<antivirusApps:array<string>>, "
    "appList array<struct<name:string,version:string,description:string>>, "
    "browserExtensions array<string>, autoUpdateEnabled boolean, autoUpdateExplanation string, "
    "firewallEnabled boolean, firewallExplanation string, encryptionEnabled boolean, "
    "encryptionExplanation struct<bootPartitionEncryptionDetails:struct<"
    "partitionFileVault2Percent:bigint,partitionFileVault2State:string,partitionName:string>>, "
    "screenLockEnabled boolean, screenLockExplanation string, screenLockTime bigint, "
    "passwordManagerEnabled boolean, passwordManagerExplanation struct<passwordManagerApps:"
    "array<string>>, "
    "windowsServices array<struct<description:string,name:string,startType:string,status:string>>"
)
PAYLOAD_FIELDS = (
    "personnelId", "serialNumber", "alias", "externalId", "model", "macAddress",
    "platformName", "platformVersion", "antivirusEnabled", "antivirusExplanation", "appList",
    "browserExtensions", "autoUpdateEnabled", "autoUpdateExplanation", "firewallEnabled",
    "firewallExplanation", "encryptionEnabled", "encryptionExplanation", "screenLockEnabled",
    "screenLockExplanation", "screenLockTime", "passwordManagerEnabled",
    "passwordManagerExplanation", "windowsServices",
)

def _no_strings() -> Column:
    return F.array().cast("array<string>")


def _strings(c: Column) -> Column:
    return F.coalesce(c, _no_strings())


def sensor_present(sense_id: Column) -> Column:
    return ~is_blank(sense_id)


def antivirus_apps(rules: Rules = DEFAULT_RULES) -> Column:
    """Software signature hits, then the sensor label, then registered product names."""
    sensor = F.when(sensor_present(F.col("d_sense")), F.array(F.lit(rules.sensor_label))) \
        .otherwise(_no_strings())
    return F.array_distinct(F.concat(_strings(F.col("av_names")), sensor,
                                     _strings(F.col("av_reg_names"))))


def antivirus_enabled(*, registered: bool = True) -> Column:
    found = (F.coalesce(F.size("av_names"), F.lit(0)) > 0) | sensor_present(F.col("d_sense"))
    if registered:
        found = found | F.coalesce(F.col("av_reg_rows") > 0, F.lit(False))
    return F.coalesce(found, F.lit(False))


def password_manager_apps() -> Column:
    return _strings(F.col("pm_names"))


def update_option() -> Column:
    return strip(F.coalesce(F.col("wu.auoptions0"), F.lit("")))


def auto_update_enabled(rules: Rules = DEFAULT_RULES) -> Column:
    return F.when(F.col("d_policy_off"), F.lit(False)) \
        .otherwise(update_option() == F.lit(rules.update_enabled_option))


def auto_update_text(rules: Rules = DEFAULT_RULES) -> Column:
    return F.when(F.col("d_policy_off"), F.lit(rules.update_policy_text)) \
        .otherwise(update_option_text(update_option(), rules))


def firewall_enabled(has_services: bool, rules: Rules = DEFAULT_RULES) -> Column:
    if not has_services:
        return F.lit(None).cast("boolean")
    return F.when(F.col("fw_status").isNull(), F.lit(False)) \
        .otherwise(F.lower(F.col("fw_status")) == F.lit(rules.firewall_running_status))


def firewall_text(has_services: bool, rules: Rules = DEFAULT_RULES) -> Column:
    if not has_services:
        return F.lit(None).cast("string")
    return F.coalesce(F.col("fw_status"), F.lit(rules.firewall_missing_text))


def encryption_percent() -> Column:
    return parse_int(F.col("bl.EncryptionPercentage"))


def encryption_enabled() -> Column:
    on = (strip(F.coalesce(F.col("bl.ProtectionStatus"), F.lit(""))) == F.lit("1")) \
        & F.coalesce(encryption_percent() == F.lit(100), F.lit(False))
    return F.when(F.col("bl").isNotNull(), on)


def encryption_details(rules: Rules = DEFAULT_RULES) -> Column:
    enabled = encryption_enabled()
    return F.when(F.col("bl").isNotNull(), F.struct(F.struct(
        encryption_percent().alias("partitionFileVault2Percent"),
        F.when(enabled, F.lit("ENCRYPTED")).otherwise(F.lit("DECRYPTED"))
        .alias("partitionFileVault2State"),
        F.coalesce(first_non_empty([F.col("bl.DriveLetter")]), F.lit(rules.default_partition))
        .alias("partitionName"),
    ).alias("bootPartitionEncryptionDetails")))


def screen_lock_time() -> Column:
    return parse_int(F.col("ss.WaitInterval"))


def screen_lock_enabled(rules: Rules = DEFAULT_RULES) -> Column:
    return F.when(F.col("ss").isNotNull(),
                  parse_flag(F.col("ss.IsEnabled"), rules) & parse_flag(F.col("ss.IsSecure"), rules))


def screen_lock_text(rules: Rules = DEFAULT_RULES) -> Column:
    wait = screen_lock_time()
    return F.when(F.col("ss").isNull(), F.lit(None).cast("string")) \
        .when(wait.isNotNull(), F.concat(F.lit("ScreenLock delay is "), wait.cast("string"),
                                         F.lit(" minutes"))) \
        .when(screen_lock_enabled(rules), F.lit("Enabled")) \
        .otherwise(F.lit("Disabled"))


def service_list() -> Column:
    return F.coalesce(F.col("services"), F.array().cast(
        "array<struct<description:string,name:string,startType:string,status:string>>"))


def app_list() -> Column:
    return F.coalesce(F.col("app_list"), F.array().cast(
        "array<struct<name:string,version:string,description:string>>"))


def features(records: DataFrame, has_services: bool, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The feature record of every merged record (identity, signals, lists)."""
    return records.select(
        F.col("u_ord").alias("user_ord"), F.col("d_ord").alias("device_ord"),
        F.col("d_rid").alias("resource_id"),
        antivirus_enabled().alias("antivirus_enabled"),
        antivirus_apps(rules).alias("antivirus_apps"),
        (F.size(password_manager_apps()) > 0).alias("pm_enabled"),
        password_manager_apps().alias("pm_apps"),
        auto_update_enabled(rules).alias("au_enabled"),
        auto_update_text(rules).alias("au_explanation"),
        app_list().alias("app_list"),
        firewall_enabled(has_services, rules).alias("fw_enabled"),
        firewall_text(has_services, rules).alias("fw_explanation"),
        encryption_enabled().alias("enc_enabled"),
        screen_lock_enabled(rules).alias("sl_enabled"),
        screen_lock_text(rules).alias("sl_explanation"),
        screen_lock_time().alias("sl_time"),
        service_list().alias("windows_services"),
        F.col("mac").alias("mac_address"),
    )


def payload_columns(has_services: bool, rules: Rules = DEFAULT_RULES) -> list[Column]:
    serial_ok = valid_serial(F.col("d_serial"), rules)
    return [
        personnel_id(F.col("u_principal")).alias("personnelId"),
        serial_ok.alias("serialNumber"),
        F.col("d_machine").alias("alias"),
        external_id(serial_ok, F.col("d_directory"), F.col("d_rid")).alias("externalId"),
        F.col("d_model").alias("model"),
        F.col("mac").alias("macAddress"),
        platform_name(F.col("d_os")).alias("platformName"),
        F.coalesce(F.col("d_build"), F.lit("Unknown")).alias("platformVersion"),
        antivirus_enabled().alias("antivirusEnabled"),
        F.struct(antivirus_apps(rules).alias("antivirusApps")).alias("antivirusExplanation"),
        app_list().alias("appList"),
        _no_strings().alias("browserExtensions"),
        auto_update_enabled(rules).alias("autoUpdateEnabled"),
        auto_update_text(rules).alias("autoUpdateExplanation"),
        firewall_enabled(has_services, rules).alias("firewallEnabled"),
        firewall_text(has_services, rules).alias("firewallExplanation"),
        encryption_enabled().alias("encryptionEnabled"),
        encryption_details(rules).alias("encryptionExplanation"),
        screen_lock_enabled(rules).alias("screenLockEnabled"),
        screen_lock_text(rules).alias("screenLockExplanation"),
        screen_lock_time().alias("screenLockTime"),
        (F.size(password_manager_apps()) > 0).alias("passwordManagerEnabled"),
        F.struct(password_manager_apps().alias("passwordManagerApps"))
        .alias("passwordManagerExplanation"),
        service_list().alias("windowsServices"),
    ]


def payload(records: DataFrame, has_services: bool, rules: Rules = DEFAULT_RULES,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """The 24-field compliance payload of every merged record, in field order.

    ``keep`` names record columns to carry along after the payload fields.
    """
    return records.select(*payload_columns(has_services, rules), *keep)


def test_overlay(payloads: DataFrame) -> DataFrame:
    """Force the five monitored signals to fixed passing values.

    Identity, app list, firewall and services keep their computed values, so the quality
    gates accept exactly the records they would accept without the overlay.
    """
    apps = F.array(*[F.lit(a) for a in TEST_OVERLAY_APPS])
    return payloads.withColumns({
        "antivirusEnabled": F.lit(True),
        "antivirusExplanation": F.struct(apps.alias("antivirusApps")),
        "autoUpdateEnabled": F.lit(True),
        "autoUpdateExplanation": F.lit(TEST_OVERLAY_UPDATE_TEXT),
        "passwordManagerEnabled": F.lit(True),
        "passwordManagerExplanation": F.struct(apps.alias("passwordManagerApps")),
        "encryptionEnabled": F.lit(True),
        "encryptionExplanation": F.struct(F.struct(
            F.lit(TEST_OVERLAY_PERCENT).cast("bigint").alias("partitionFileVault2Percent"),
            F.lit(TEST_OVERLAY_STATE).alias("partitionFileVault2State"),
            F.lit(TEST_OVERLAY_PARTITION).alias("partitionName"),
        ).alias("bootPartitionEncryptionDetails")),
        "screenLockEnabled": F.lit(True),
        "screenLockExplanation": F.lit(TEST_OVERLAY_LOCK_TEXT),
        "screenLockTime": F.lit(TEST_OVERLAY_LOCK_MINUTES).cast("bigint"),
    })


def sandbox_rewrite(payloads: DataFrame, old: str, new: str) -> DataFrame:
    """Replace every case-sensitive occurrence of ``old`` in personnelId by ``new``."""
    return payloads.withColumn(
        "personnelId", F.replace(F.col("personnelId"), F.lit(old), F.lit(new)))
