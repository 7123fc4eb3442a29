"""The employment check: keep users whose HR status is current employee or contractor.

The HR lookup result is a table (``personnel``: email, employment_status,
lookup_error), produced once per e-mail by ``sources.delivery.lookup_statuses`` or
supplied by the caller. The check is then a left join on the e-mail, unique on the
personnel side, so no user row is multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcomply.config import DEFAULT_RULES, Rules

OUTCOME_ACTIVE = "active"
OUTCOME_EXCLUDED = "excluded"
OUTCOME_ERRORED = "errored"
FORMER_STATUS = "FORMER_EMPLOYEE"


def _lookup(personnel: DataFrame) -> DataFrame:
    return personnel.select(
        F.col("email").alias("p_email"),
        F.col("employment_status").alias("p_status"),
        F.coalesce(F.col("lookup_error").cast("string").try_cast("boolean"), F.lit(False))
        .alias("p_error"),
        F.lit(True).alias("p_found"))


def with_employment(users_c: DataFrame, personnel: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Conformed users plus ``p_status``, ``p_error`` and ``employment`` outcome.

    Users whose e-mail is missing or lacks ``@`` are never looked up.
    """
    looked_up = users_c.where(F.col("u_email").contains("@"))
    skipped = users_c.where(~F.coalesce(F.col("u_email").contains("@"), F.lit(False)))
    p = _lookup(personnel)
    joined = looked_up.join(p, looked_up["u_email"] == p["p_email"], "left").drop("p_email")
    skipped = skipped.withColumns({"p_status": F.lit(None).cast("string"),
                                   "p_error": F.lit(None).cast("boolean"),
                                   "p_found": F.lit(None).cast("boolean")})
    both = joined.unionByName(skipped)
    outcome = (F.when(F.coalesce(F.col("p_error"), F.lit(False)), F.lit(OUTCOME_ERRORED))
               .when(F.coalesce(F.col("p_found"), F.lit(False))
                     & F.col("p_status").isin(*rules.active_statuses), F.lit(OUTCOME_ACTIVE))
               .otherwise(F.lit(OUTCOME_EXCLUDED)))
    return both.withColumn("employment", outcome)


def active_users(users_c: DataFrame, personnel: DataFrame,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Conformed users kept by the employment check (repeats kept)."""
    checked = with_employment(users_c, personnel, rules)
    return checked.where(F.col("employment") == OUTCOME_ACTIVE).select(
        *users_c.columns, F.col("p_status").alias("employment_status"))


def status_lookup(users_c: DataFrame, personnel: DataFrame) -> DataFrame:
    """One row per distinct usable e-mail: outcome found / not_found / error and the status."""
    emails = (users_c.select(F.col("u_email").alias("email"))
              .where(F.col("email").contains("@")).distinct())
    p = _lookup(personnel)
    joined = emails.join(p, emails["email"] == p["p_email"], "left")
    return joined.select(
        "email",
        F.when(F.col("p_found").isNull(), F.lit("not_found"))
        .when(F.col("p_error"), F.lit("error"))
        .otherwise(F.lit("found")).alias("outcome"),
        F.when(F.col("p_found") & ~F.col("p_error"), F.col("p_status")).alias("employment_status"))


def personnel_counts(users_c: DataFrame, personnel: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: active, excluded and errored user rows (repeats counted)."""
    checked = with_employment(users_c, personnel, rules)
    return checked.agg(
        F.count_if(F.col("employment") == OUTCOME_ACTIVE).alias("active"),
        F.count_if(F.col("employment") == OUTCOME_EXCLUDED).alias("excluded"),
        F.count_if(F.col("employment") == OUTCOME_ERRORED).alias("errored"))


def leaver_devices(pairs: DataFrame, personnel: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Devices matched to a former employee and to no current staff, with the leavers' e-mails.

    ``pairs`` holds the matched (user, device) rows. Users of any other or unknown status
    neither add nor remove a device.
    """
    used = with_employment(
        pairs.select("u_email", "d_ord", "d_rid", "d_netbios",
                     F.col("device.Last_Logon_Timestamp0").alias("last_logon")), personnel, rules)
    left = (F.col("p_status") == FORMER_STATUS) & (F.col("employment") != OUTCOME_ERRORED)
    return (used.groupBy(F.col("d_ord").alias("device_ord"))
            .agg(F.first("d_rid").alias("resource_id"), F.first("d_netbios").alias("machine_name"),
                 F.first("last_logon").alias("last_logon"),
                 F.sort_array(F.collect_set(F.when(left, F.col("u_email")))).alias("emails"),
                 F.max(F.col("employment") == OUTCOME_ACTIVE).alias("in_use"))
            .where((F.size("emails") > 0) & ~F.col("in_use")).drop("in_use"))
