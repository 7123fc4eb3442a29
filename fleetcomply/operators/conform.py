"""Conformed views of the inventory tables.

Source tables spell the same field several ways (``Netbios_Name0`` / ``Name0`` /
``netbios_name0`` / ``name0``; ``resource_id`` / ``ResourceID`` / ``RESOURCEID`` ...).
Each conform function resolves them once, by exact name, into fixed column names the
rest of the job uses. It is a single projection, so it adds no stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetcomply.config import DEFAULT_RULES, Rules
from fleetcomply.functions.text import parse_flag, parse_int
from fleetcomply.sources.registry import ID_SPELLINGS
from fleetcomply.sources.tables import Columns

# Logical fields and their source spellings, in priority order.
MACHINE_NAME = ("Netbios_Name0", "Name0", "netbios_name0", "name0")
DEVICE_USER = ("user_name0", "User_Name0")
DEVICE_DOMAIN = ("user_domain0", "User_Domain0")
SERIAL = ("SerialNumber", "serial_number")
DIRECTORY_ID = ("AADDeviceID", "aad_device_id")
OS_NAME = ("Operating_System_Name_and0", "operating_system_name_and0")
BUILD = ("Build01", "BuildExt")
USER_MACHINE = ("Netbios_Name0", "netbios_name0")
# Principal-name spellings: the first (misspelt) one is the one exports usually carry.
PRINCIPAL = ("User_Princiipal_Name0", "User_Principal_Name0", "user_principal_name0")
LOOKUP_PRINCIPAL = ("User_Princiipal_Name0", "user_principal_name0")

# Eligibility tests in the order they are reported; each is (reason, failing condition).
EXCLUSION_REASONS = ("not_assigned", "virtual", "decommissioned", "obsolete", "inactive", "server")


def resource_id(cols: Columns) -> Column:
    """Device id from the first present id spelling; a null or bad value gives null."""
    name = cols.first_present(ID_SPELLINGS)
    if name is None:
        return F.lit(None).cast("bigint")
    c = cols.col(name)
    dtype = cols.dtype(name)
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return c.cast("bigint")
    return parse_int(c)


def _typed(cols: Columns, name: str, dtype: str) -> Column:
    """A column read as the type the eligibility tests expect (text is converted)."""
    if not cols.has(name):
        return F.lit(None).cast(dtype)
    current = cols.dtype(name)
    if current == dtype:
        return cols.col(name)
    if dtype == "bigint" and current in ("int", "smallint", "tinyint"):
        return cols.col(name).cast("bigint")
    if dtype == "bigint":
        return parse_int(cols.col(name))
    return cols.col(name).cast("string").try_cast(dtype)


def eligibility_columns(cols: Columns) -> list[Column]:
    """Five eligibility inputs as typed columns ``d_assigned`` ... ``d_active`` (the sixth is ``d_os``).

    When the source already has the expected type these are plain column references,
    so filters on them reach the Parquet scan.
    """
    return [
        _typed(cols, "is_assigned_to_user0", "boolean").alias("d_assigned"),
        _typed(cols, "is_virtual_machine0", "boolean").alias("d_virtual"),
        _typed(cols, "decommissioned0", "bigint").alias("d_decommissioned"),
        _typed(cols, "obsolete0", "bigint").alias("d_obsolete"),
        _typed(cols, "active0", "bigint").alias("d_active"),
    ]


def eligibility_failures() -> list[Column]:
    """Per test, the condition under which a conformed device fails it (null never fails)."""
    return [
        F.col("d_assigned") == F.lit(False),
        F.col("d_virtual") == F.lit(True),
        F.col("d_decommissioned") != F.lit(0),
        F.col("d_obsolete") != F.lit(0),
        F.col("d_active") == F.lit(0),
        F.col("d_os").contains("Server"),
    ]


def eligibility_condition() -> Column:
    """All six tests pass, written as ``(c IS NULL OR test)`` terms that push down."""
    passes = [
        F.col("d_assigned").isNull() | F.col("d_assigned"),
        F.col("d_virtual").isNull() | ~F.col("d_virtual"),
        F.col("d_decommissioned").isNull() | (F.col("d_decommissioned") == 0),
        F.col("d_obsolete").isNull() | (F.col("d_obsolete") == 0),
        F.col("d_active").isNull() | (F.col("d_active") != 0),
        F.col("d_os").isNull() | ~F.col("d_os").contains("Server"),
    ]
    cond = passes[0]
    for p in passes[1:]:
        cond = cond & p
    return cond


def exclusion_reason() -> Column:
    """The first eligibility test a conformed device row fails, or null."""
    fails = eligibility_failures()
    expr = None
    for reason, fail in zip(EXCLUSION_REASONS, fails):
        cond = F.coalesce(fail, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def conform_devices(devices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Devices with fixed-name fields (``d_*``) and the raw row as ``device``.

    ``device`` holds every source column except the id spellings and ``ResourceType``,
    as the raw merged record shows it.
    """
    cols = Columns(devices)
    raw = cols.passthrough(exclude=ID_SPELLINGS + ("ResourceType",))
    flags = [parse_flag(cols.col(n), rules) for n in
             ("disable_windows_update_access", "do_not_connect_to_wu_locations") if cols.has(n)]
    policy_off = F.lit(False)
    for f in flags:
        policy_off = policy_off | f
    return cols.df.select(
        _typed(cols, "_ord", "bigint").alias("d_ord"),
        resource_id(cols).alias("d_rid"),
        cols.first_non_empty(MACHINE_NAME).alias("d_machine"),
        cols.get("Netbios_Name0").alias("d_netbios"),
        cols.first_non_empty(DEVICE_USER).alias("d_user"),
        cols.first_non_empty(DEVICE_DOMAIN).alias("d_domain"),
        cols.first_non_empty(SERIAL).alias("d_serial"),
        cols.first_non_empty(DIRECTORY_ID).alias("d_directory"),
        cols.get("CPUType0").alias("d_model"),
        cols.get(cols.first_present(OS_NAME) or OS_NAME[0]).alias("d_os"),
        cols.first_non_empty(BUILD).alias("d_build"),
        cols.get("sense_id").alias("d_sense"),
        policy_off.alias("d_policy_off"),
        *eligibility_columns(cols),
        F.struct(*raw).alias("device"),
    ).withColumn("d_exclusion", exclusion_reason())


def conform_users(users: DataFrame) -> DataFrame:
    """Users with fixed-name fields (``u_*``) and the raw row (less machine names) as ``user``."""
    cols = Columns(users)
    raw = cols.passthrough(exclude=USER_MACHINE)
    principal = cols.first_non_empty(PRINCIPAL)
    lookup = cols.first_non_empty(LOOKUP_PRINCIPAL)
    return cols.df.select(
        _typed(cols, "_ord", "bigint").alias("u_ord"),
        cols.get("user_name0").alias("u_name"),
        cols.get("windows_nt_domain0").alias("u_domain"),
        cols.first_non_empty(USER_MACHINE).alias("u_machine"),
        principal.alias("u_principal"),
        F.lower(lookup).alias("u_email"),
        F.struct(*raw).alias("user"),
    )


def child_ids(child: DataFrame) -> DataFrame:
    """A child table reduced to its parsed device id ``rid`` and ``_ord``."""
    cols = Columns(child)
    return cols.df.select(resource_id(cols).alias("rid"), _typed(cols, "_ord", "bigint").alias("_ord"))


def conform_child(child: DataFrame, fields: dict[str, tuple[str, ...]]) -> DataFrame:
    """A child table as ``rid``, ``_ord`` and one column per logical field.

    ``fields`` maps an output name to source spellings; the first non-empty one wins.
    Non-string sources are read as text.
    """
    cols = Columns(child)
    out = [resource_id(cols).alias("rid"), _typed(cols, "_ord", "bigint").alias("_ord")]
    for name, spellings in fields.items():
        present = cols.present(spellings)
        as_text = [cols.col(s) if cols.dtype(s) == "string" else cols.col(s).cast(StringType())
                   for s in present]
        if not as_text:
            out.append(F.lit(None).cast("string").alias(name))
        elif len(as_text) == 1 and len(spellings) == 1:
            out.append(as_text[0].alias(name))
        else:
            out.append(F.coalesce(*[F.when(c != "", c) for c in as_text]).alias(name))
    return cols.df.select(*out)
