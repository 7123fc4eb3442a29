"""Misspelt device accounts: names no user has, one typing error away from a user's.

Two names that differ by one inserted, deleted or replaced character become equal when at most one
character is left out of each. So every name is indexed under itself and under all its shortened
forms, and an equi-join on those finds all candidates; no name is compared with all others.

The forms take many times the room of the accounts they come from, which Spark's size estimates
miss: it would send them whole to every executor, by way of the driver. So both joins ask for a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcomply.functions.text import lower_stripped_or_empty


def _accounts(rows: DataFrame, user: str, domain: str, order: str, count: str) -> DataFrame:
    """Distinct (domain, name) accounts, normalised, with the number of rows that carry each."""
    return (rows.select(lower_stripped_or_empty(F.col(domain)).alias("domain"),
                        lower_stripped_or_empty(F.col(user)).alias("name"), F.col(order).alias("place"))
            .where("name != ''").groupBy("domain", "name").agg(F.count_distinct("place").alias(count)))


def _indexed(accounts: DataFrame) -> DataFrame:
    """A row for the name itself and for each form that lacks one character; forms as hashes, to stay short."""
    forms = F.expr("""array_distinct(array_append(transform(sequence(1, length(name)),
        i -> xxhash64(concat(substring(name, 1, i - 1), substring(name, i + 1)))), xxhash64(name)))""")
    return accounts.withColumn("form", F.explode(forms))


def near_accounts(users_c: DataFrame, devices_c: DataFrame) -> DataFrame:
    """Pairs of a device account and a user account of one domain whose names are one character apart.

    Device names that any user has, in whatever domain, are no misspellings. Case and outer white
    space don't matter, blank names don't count, and ``devices`` and ``users`` count distinct rows.
    """
    users = _accounts(users_c, "u_name", "u_domain", "u_ord", "users")
    devices = (_accounts(devices_c, "d_user", "d_domain", "d_ord", "devices")
               .join(users.select("name").hint("merge"), "name", "left_anti"))
    pairs = (_indexed(devices).withColumnRenamed("name", "device_name")
             .join(_indexed(users).withColumnRenamed("name", "user_name").hint("merge"), ["domain", "form"])
             .where(F.levenshtein("device_name", "user_name", 1) == 1))
    return pairs.select("domain", "device_name", "user_name", "devices", "users").distinct()
