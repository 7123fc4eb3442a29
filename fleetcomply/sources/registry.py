"""The registry of inventory tables and the loader that scopes them to a device set.

A child table is described by one ``ChildSpec``: whether it holds one row per device
(the last row wins) or many, and whether the job can run without it. A missing
required table fails the load; a missing optional table is reported as absent and
contributes nothing for the whole run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcomply.config import DEFAULT_RULES, Rules
from fleetcomply.sources.tables import MissingTableError, read_table

# Spellings of the device-id column, in the order they are tried.
ID_SPELLINGS = ("resource_id", "ResourceID", "RESOURCEID")


@dataclass(frozen=True)
class ChildSpec:
    name: str
    many: bool
    required: bool


# The eight per-device child tables: windows_update and installed_software are required.
CHILD_TABLES: tuple[ChildSpec, ...] = (
    ChildSpec("windows_update", many=False, required=True),
    ChildSpec("installed_software", many=True, required=True),
    ChildSpec("antivirus_product", many=True, required=False),
    ChildSpec("firewall_product", many=True, required=False),
    ChildSpec("bitlocker", many=False, required=False),
    ChildSpec("screensaver", many=False, required=False),
    ChildSpec("services", many=True, required=False),
    ChildSpec("network_adapter", many=False, required=False),
)

CHILD_NAMES = tuple(s.name for s in CHILD_TABLES)
INVENTORY_TABLES = ("users", "personnel", "devices") + CHILD_NAMES


@dataclass
class Inventory:
    """The tables of one run. An absent optional child is ``None``."""

    users: DataFrame
    devices: DataFrame
    children: dict[str, DataFrame | None]
    personnel: DataFrame | None = None
    absent: list[str] = field(default_factory=list)

    def child(self, name: str) -> DataFrame | None:
        return self.children.get(name)

    def has(self, name: str) -> bool:
        return self.children.get(name) is not None


def load_inventory(spark: SparkSession, tables_dir: str, *,
                   children: tuple[ChildSpec, ...] = CHILD_TABLES,
                   include: tuple[str, ...] | None = None,
                   with_personnel: bool = True,
                   rules: Rules = DEFAULT_RULES) -> Inventory:
    """Read users, devices, personnel and every registered child table.

    ``include`` limits the children to a subset (the others count as not supplied).
    Raises MissingTableError for a missing required table.
    """
    users = read_table(spark, tables_dir, "users", rules=rules)
    devices = read_table(spark, tables_dir, "devices", rules=rules)
    personnel = read_table(spark, tables_dir, "personnel", rules=rules) if with_personnel else None
    loaded: dict[str, DataFrame | None] = {}
    absent: list[str] = []
    for spec in children:
        if include is not None and spec.name not in include:
            if spec.required:
                raise MissingTableError(f"required table {spec.name!r} was excluded")
            loaded[spec.name] = None
            absent.append(spec.name)
            continue
        try:
            loaded[spec.name] = read_table(spark, tables_dir, spec.name, rules=rules)
        except MissingTableError:
            if spec.required:
                raise
            loaded[spec.name] = None
            absent.append(spec.name)
    return Inventory(users=users, devices=devices, children=loaded,
                     personnel=personnel, absent=absent)


def registry_rows(spark: SparkSession, inventory: Inventory, device_ids: DataFrame,
                  children: tuple[ChildSpec, ...] = CHILD_TABLES) -> DataFrame:
    """Every child row whose id is in the device set: (table, resource_id, _ord).

    ``device_ids`` has one column ``resource_id``. Each child is scoped with a left semi
    join, so a child row appears once however often its id occurs among devices.
    """
    from fleetcomply.operators.conform import child_ids

    ids = device_ids.select(F.col("resource_id").alias("rid")).where(F.col("rid").isNotNull())
    parts = []
    for spec in children:
        df = inventory.child(spec.name)
        if df is None:
            continue
        scoped = child_ids(df).join(ids, "rid", "left_semi")
        parts.append(scoped.select(F.lit(spec.name).alias("table"),
                                   F.col("rid").alias("resource_id"), "_ord"))
    if not parts:
        return spark.createDataFrame([], "table string, resource_id bigint, _ord bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
