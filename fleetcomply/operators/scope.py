"""Which devices a run looks at: eligibility, name prefixes and the three scopes.

All scopes are left semi joins, so a device or child row is kept once however many
keys match it, and Catalyst pushes the eligibility and prefix predicates below the
joins. The key sets (user names, machine names, device ids) grow with the data; they
are never collected to the driver. Adaptive execution broadcasts a key set at run time
only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcomply.config import DEFAULT_RULES, Rules
from fleetcomply.functions.text import non_empty
from fleetcomply.operators.conform import eligibility_condition, resource_id
from fleetcomply.sources.tables import Columns


def eligible(devices_c: DataFrame) -> DataFrame:
    """Conformed devices passing all six eligibility tests (a null passes each)."""
    return devices_c.where(eligibility_condition())


def prefix_condition(name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    upper = F.upper(name)
    cond = F.lit(False)
    for p in rules.name_prefixes:
        cond = cond | upper.startswith(p)
    return F.coalesce(cond, F.lit(False))


def name_prefix_filter(devices_c: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Conformed devices whose upper-cased machine name starts with a listed prefix."""
    return devices_c.where(prefix_condition(F.col("d_machine"), rules))


def user_names(users_c: DataFrame) -> DataFrame:
    """Non-empty raw account names of users, as column ``name``."""
    return (users_c.select(non_empty(F.col("u_name")).alias("name"))
            .where(F.col("name").isNotNull()))


def roster_names(users_c: DataFrame) -> DataFrame:
    """Non-empty roster machine names of users, as column ``name``."""
    return (users_c.select(F.col("u_machine").alias("name"))
            .where(F.col("name").isNotNull()))


def scope_by_user(devices_c: DataFrame, users_c: DataFrame) -> DataFrame:
    """Table mode: eligible devices whose raw account name is one of the users' names."""
    names = user_names(users_c)
    return eligible(devices_c).join(names, devices_c["d_user"] == names["name"], "left_semi")


def scope_by_machine(devices_c: DataFrame, users_c: DataFrame) -> DataFrame:
    """Roster mode: devices whose machine name equals a roster name exactly; no eligibility."""
    names = roster_names(users_c)
    return devices_c.join(names, devices_c["d_netbios"] == names["name"], "left_semi")


def scoped_devices(devices_c: DataFrame, users_c: DataFrame, *, roster: bool = False,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The device rows a run works on: mode scope, then the name-prefix filter."""
    scoped = scope_by_machine(devices_c, users_c) if roster else scope_by_user(devices_c, users_c)
    return name_prefix_filter(scoped, rules)


def device_ids(devices_c: DataFrame) -> DataFrame:
    """Non-null device ids as column ``rid``, repeats included, for semi joins."""
    return devices_c.select(F.col("d_rid").alias("rid")).where(F.col("rid").isNotNull())


def device_id_set(devices_c: DataFrame) -> DataFrame:
    """Distinct non-null device ids as column ``rid``."""
    return device_ids(devices_c).distinct()


def scope_by_id(child: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of a raw child table whose device id is in ``ids`` (column ``rid``).

    Null ids never match; an empty id set gives no rows.
    """
    cols = Columns(child)
    with_id = cols.df.select("*", resource_id(cols).alias("_scope_rid"))
    kept = with_id.join(ids.select(F.col("rid").alias("_scope_rid")), "_scope_rid", "left_semi")
    return kept.drop("_scope_rid") if cols.df is child else kept.drop("_scope_rid").toDF(*cols.names)
