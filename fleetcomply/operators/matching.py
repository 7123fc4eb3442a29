"""Matching users to devices.

A user row first tries its roster machine name (one device: the last scoped device of
that name); if that misses, it takes every scoped device whose normalised
(account, domain) equals its own. Both paths are equi-joins; repeated user or device
rows repeat the pairs, exactly as the record count of the run requires.

Skew: a shared service account can own many devices, which makes one account key hot
on the device side. The account join is a plain shuffle join, so adaptive execution
splits a skewed partition of the device side across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcomply.functions.text import lower_stripped_or_empty


def last_device_per_name(scoped: DataFrame) -> DataFrame:
    """One scoped device per machine name: the row with the highest ``d_ord``."""
    cols = [c for c in scoped.columns]
    return (scoped.where(F.col("d_machine").isNotNull())
            .groupBy(F.col("d_machine").alias("m_name"))
            .agg(F.max_by(F.struct(*cols), F.col("d_ord")).alias("m"))
            .select("m_name", "m.*"))


def _same_machine(users_c: DataFrame, by_name: DataFrame) -> Column:
    """Join condition on the machine name. Most users have none: their rows are dealt out by
    a hash, not sent to one task together, and match nothing."""
    key = F.coalesce(users_c["u_machine"], F.xxhash64(users_c["u_ord"]).cast("string"))
    return (key == by_name["m_name"]) & users_c["u_machine"].isNotNull()


def match_by_machine(users_c: DataFrame, scoped: DataFrame) -> DataFrame:
    """User rows with a roster machine name hitting a scoped device, with that device."""
    by_name = last_device_per_name(scoped)
    return (users_c.join(by_name, users_c["u_machine"] == by_name["m_name"], "inner")
            .drop("m_name").withColumn("matched_by", F.lit("machine")))


def _account_keyed_devices(scoped: DataFrame) -> DataFrame:
    return (scoped.withColumn("k_user", lower_stripped_or_empty(F.col("d_user")))
            .withColumn("k_domain", lower_stripped_or_empty(F.col("d_domain")))
            .where(F.col("k_user") != ""))


def _account_keyed_users(users_c: DataFrame) -> DataFrame:
    return (users_c.withColumn("k_user", lower_stripped_or_empty(F.col("u_name")))
            .withColumn("k_domain", lower_stripped_or_empty(F.col("u_domain")))
            .where(F.col("k_user") != ""))


def match_by_account(users_c: DataFrame, scoped: DataFrame) -> DataFrame:
    """Every (user row, scoped device row) pair with equal normalised account and domain."""
    return (_account_keyed_users(users_c)
            .join(_account_keyed_devices(scoped), ["k_user", "k_domain"], "inner")
            .drop("k_user", "k_domain").withColumn("matched_by", F.lit("account")))


def match_with_fallback(users_c: DataFrame, scoped: DataFrame) -> DataFrame:
    """Per user row: the machine-name match if it hits, otherwise all account matches.

    One left join decides the machine path for every user row; the rows it leaves
    unmatched go on to the account join. Unmatched users produce nothing.
    """
    by_name = last_device_per_name(scoped)
    tried = users_c.join(by_name, _same_machine(users_c, by_name), "left")
    by_machine = (tried.where(F.col("m_name").isNotNull()).drop("m_name")
                  .withColumn("matched_by", F.lit("machine")))
    rest = tried.where(F.col("m_name").isNull()).select(*users_c.columns)
    by_account = match_by_account(rest, scoped)
    return by_machine.unionByName(by_account.select(*by_machine.columns))


def unmatched_users(users_c: DataFrame, scoped: DataFrame) -> DataFrame:
    """User rows with no pair in ``match_with_fallback``, with the reason.

    ``blank_account`` when the account name is blank (so only a machine match could
    have hit), else ``no_match``. Anti joins keep repeated user rows.
    """
    by_name = last_device_per_name(scoped).select("m_name")
    no_machine = users_c.join(by_name, _same_machine(users_c, by_name), "left_anti")
    keyed_devices = _account_keyed_devices(scoped).select("k_user", "k_domain").distinct()
    keyed = (no_machine.withColumn("k_user", lower_stripped_or_empty(F.col("u_name")))
             .withColumn("k_domain", lower_stripped_or_empty(F.col("u_domain"))))
    missing = keyed.join(keyed_devices, ["k_user", "k_domain"], "left_anti")
    return missing.withColumn(
        "reason", F.when(F.col("k_user") == "", F.lit("blank_account")).otherwise(F.lit("no_match"))
    ).drop("k_user", "k_domain")


def unmatched_devices(scoped: DataFrame, pairs: DataFrame) -> DataFrame:
    """Scoped devices no user matched (``no_user``) and matched ones with no id (``no_id``).

    One row per distinct device ``_ord`` and reason.
    """
    devices = scoped.select("d_ord", "d_netbios", "d_rid").dropDuplicates(["d_ord"])
    matched = pairs.select("d_ord").distinct()
    no_user = devices.join(matched, "d_ord", "left_anti").withColumn("reason", F.lit("no_user"))
    no_id = (devices.join(matched, "d_ord", "left_semi").where(F.col("d_rid").isNull())
             .withColumn("reason", F.lit("no_id")))
    return (no_user.unionByName(no_id)
            .select(F.col("d_ord").alias("device_ord"), F.col("d_netbios").alias("Netbios_Name0"),
                    "reason"))
