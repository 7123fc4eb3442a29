"""Per-device summaries of the child tables, one row per device id.

Every summary is an aggregation keyed by the device id, built so that skew stays cheap:

* "last row" tables use ``max_by`` over ``_ord``, which Spark combines map-side, so a
  device with millions of rows still ships one partial row per map task;
* "first-seen distinct" lists (applications, detected products, registered names)
  first aggregate on (device, item) with ``min(_ord)``: the shuffle is keyed by the
  item as well, so a hot device spreads over many tasks and repeats collapse before
  the per-device list is built. Only the distinct items of a device reach its list.

Child rows are attached to records after aggregation, never before, so a device that
two users share does not multiply its child rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcomply.config import DEFAULT_RULES, Rules
from fleetcomply.functions.rules import is_antivirus_name, is_password_manager_name
from fleetcomply.functions.text import first_non_empty, non_empty
from fleetcomply.operators.conform import conform_child, resource_id
from fleetcomply.sources.tables import Columns, arrival_order

# Fields read from each child table (output name -> source spellings).
UPDATE_FIELDS = {"auoptions0": ("auoptions0",)}
BITLOCKER_FIELDS = {"ProtectionStatus": ("ProtectionStatus",),
                    "EncryptionPercentage": ("EncryptionPercentage",),
                    "DriveLetter": ("DriveLetter",)}
SCREENSAVER_FIELDS = {"IsEnabled": ("IsEnabled",), "IsSecure": ("IsSecure",),
                      "WaitInterval": ("WaitInterval",)}
# The three MAC spellings are kept apart (mac_1..3) and resolved inside the last row.
ADAPTER_FIELDS = {"mac_1": ("MACAddress0",), "mac_2": ("MACAddress",), "mac_3": ("macaddress",)}
SOFTWARE_FIELDS = {"name": ("product_name_0",), "version": ("product_version_0",)}
SERVICE_FIELDS = {"description": ("Description", "description"), "name": ("Name", "name"),
                  "startType": ("StartType", "startType"), "status": ("Status", "status")}
PRODUCT_FIELDS = {"name": ("display_name0",), "state": ("product_state0",)}


def keyed(child: DataFrame, fields: dict[str, tuple[str, ...]]) -> DataFrame:
    """Conformed child rows with a non-null device id."""
    return conform_child(child, fields).where(F.col("rid").isNotNull())


def last_per_key(rows: DataFrame, value_cols: list[str], alias: str) -> DataFrame:
    """``rid`` and a struct ``alias`` holding the row with the highest ``_ord``."""
    return rows.groupBy("rid").agg(
        F.max_by(F.struct(*value_cols), F.col("_ord")).alias(alias))


def ordered_list(rows: DataFrame, value_cols: list[str], alias: str) -> DataFrame:
    """``rid`` and an array ``alias`` of all its rows in ``_ord`` order, repeats kept."""
    return rows.groupBy("rid").agg(
        F.sort_array(F.collect_list(F.struct("_ord", *value_cols))).alias("_l")
    ).select("rid", F.transform("_l", lambda x: F.struct(*[x[c].alias(c) for c in value_cols]))
             .alias(alias))


PAGE_POSITIONS = 1000
NO_POSITION = -2**63  # the page, while grouping, of rows without an arrival position


def paged_rows(rows: DataFrame, value_cols: list[str], device_ids: DataFrame,
               positions: int = PAGE_POSITIONS) -> DataFrame:
    """``rid``, ``page`` and ``rows``: what a listed device has within so many arrival positions, in order.

    The pages of the listed devices (column ``rid``) are found from the rows' keys alone. The rows then
    go straight to their page: they are shuffled once, and those of a device with a large share
    of the table spread over many tasks.
    """
    page = F.coalesce(F.floor(F.col("_ord") / positions), F.lit(NO_POSITION))
    paged = rows.withColumn("page", page)
    wanted = paged.select("rid", "page").distinct().join(device_ids.select("rid"), "rid", "left_semi")
    pages = (paged.join(wanted.hint("merge"), ["rid", "page"], "left_semi").groupBy("rid", "page")
             .agg(F.sort_array(F.collect_list(F.struct("_ord", *value_cols))).alias("rows")))
    return pages.withColumn("page", F.nullif("page", F.lit(NO_POSITION)))


def nested_pages(child: DataFrame, device_ids: DataFrame, positions: int = PAGE_POSITIONS) -> DataFrame:
    """All rows of the listed devices as JSON texts: resource_id, page, rows.

    A page holds each row within ``positions`` arrival positions once, so no list grows with a
    device. Rows without a device id belong to none. ``device_ids`` has a column ``rid``.
    """
    cols = Columns(child)
    rows = cols.df.select(resource_id(cols).alias("rid"), arrival_order(cols.df).alias("_ord"),
                          F.to_json(F.struct(*cols.passthrough()), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("row"))
    pages = paged_rows(rows.where(F.col("rid").isNotNull()), ["row"], device_ids, positions)
    return pages.select(
        F.col("rid").alias("resource_id"), "page", F.array_distinct(F.col("rows")["row"]).alias("rows"))


# The single-row tables: (table, fields, struct column, presence flag).
SINGLE_ROW_TABLES = (
    ("windows_update", UPDATE_FIELDS, "wu", "has_update"),
    ("bitlocker", BITLOCKER_FIELDS, "bl", "has_bitlocker"),
    ("screensaver", SCREENSAVER_FIELDS, "ss", "has_screensaver"),
    ("network_adapter", ADAPTER_FIELDS, "na", "has_adapter"),
)


def _struct_type(fields: dict[str, tuple[str, ...]]) -> str:
    return "struct<" + ",".join(f"{f}:string" for f in fields) + ">"


def single_row_summary(children: dict[str, DataFrame | None]) -> DataFrame | None:
    """rid, wu, bl, ss, mac and has_* flags: the last row of each single-row table.

    The four tables are tagged and unioned, then reduced by one aggregation keyed by
    the device id (``max_by`` over ``_ord`` within each tag, combined map-side): one
    shuffle and one join for all four instead of one each. A table that was not
    supplied gives nulls and a false flag.
    """
    supplied = [t for t in SINGLE_ROW_TABLES if children.get(t[0]) is not None]
    if not supplied:
        return None
    parts = []
    for name, fields, alias, _ in supplied:
        rows = keyed(children[name], fields)
        cols = [F.struct(*fields).alias(a) if a == alias else F.lit(None).cast(_struct_type(f)).alias(a)
                for _, f, a, _ in SINGLE_ROW_TABLES]
        parts.append(rows.select("rid", "_ord", F.lit(alias).alias("_t"), *cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    aggs = []
    for name, _, alias, flag in SINGLE_ROW_TABLES:
        mine = F.col("_t") == F.lit(alias)
        aggs.append(F.max_by(F.col(alias), F.when(mine, F.col("_ord"))).alias(alias))
        aggs.append(F.coalesce(F.max(mine), F.lit(False)).alias(flag))
    last = union.groupBy("rid").agg(*aggs)
    return last.select(
        "rid", "wu", "bl", "ss",
        first_non_empty([F.col("na.mac_1"), F.col("na.mac_2"), F.col("na.mac_3")]).alias("mac"),
        *[flag for *_, flag in SINGLE_ROW_TABLES])


def _of_devices(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    """The rows whose ``rid`` is in ``ids`` (column ``rid``); all of them without ``ids``."""
    return rows if ids is None else rows.join(ids, "rid", "left_semi")


def software_summary(software: DataFrame, rules: Rules = DEFAULT_RULES,
                     ids: DataFrame | None = None) -> DataFrame:
    """rid, app_list, av_names, pm_names, software_rows.

    app_list: first-seen distinct (name, version) with an empty version read as
    ``Unknown``; av_names / pm_names: first-seen distinct names matching the signature
    lists. Stage one groups by (rid, name, version) so repeats and a hot device are
    reduced map-side; stage two builds each device's list from its distinct items, and
    the signature regexes run once per distinct item instead of once per row. With
    ``ids`` only those devices get a list.
    """
    rows = keyed(software, SOFTWARE_FIELDS)
    items = (rows.select(
        "rid", "_ord",
        non_empty(F.col("name")).alias("name"),
        F.coalesce(non_empty(F.col("version")), F.lit("Unknown")).alias("version"))
        .groupBy("rid", "name", "version")
        .agg(F.min("_ord").alias("first"), F.count(F.lit(1)).alias("n")))
    flagged = _of_devices(items, ids).select(
        "rid", "n",
        F.when(F.col("name").isNotNull(), F.struct(
            "first", "name", "version",
            is_antivirus_name(F.col("name"), rules).alias("av"),
            is_password_manager_name(F.col("name"), rules).alias("pm"))).alias("item"))
    per_device = flagged.groupBy("rid").agg(
        F.sort_array(F.collect_list("item")).alias("_items"),
        F.sum("n").alias("software_rows"))
    def names(flag: str) -> Column:
        return F.array_distinct(F.transform(
            F.filter("_items", lambda x: x[flag]), lambda x: x["name"]))

    return per_device.select(
        "rid",
        F.transform("_items", lambda x: F.struct(
            x["name"].alias("name"), x["version"].alias("version"),
            x["name"].alias("description"))).alias("app_list"),
        names("av").alias("av_names"),
        names("pm").alias("pm_names"),
        "software_rows")


def distinct_names_summary(products: DataFrame, prefix: str) -> DataFrame:
    """rid, <prefix>_names (first-seen distinct non-empty names), <prefix>_rows."""
    rows = keyed(products, PRODUCT_FIELDS)
    items = (rows.select("rid", "_ord", non_empty(F.col("name")).alias("name"))
             .groupBy("rid", "name")
             .agg(F.min("_ord").alias("first"), F.count(F.lit(1)).alias("n")))
    per_device = items.groupBy("rid").agg(
        F.sort_array(F.collect_list(
            F.when(F.col("name").isNotNull(), F.struct("first", "name")))).alias("_items"),
        F.sum("n").alias(f"{prefix}_rows"))
    return per_device.select(
        "rid", F.transform("_items", lambda x: x["name"]).alias(f"{prefix}_names"),
        f"{prefix}_rows")


def service_summary(services: DataFrame, rules: Rules = DEFAULT_RULES,
                    ids: DataFrame | None = None) -> DataFrame:
    """rid, services (every row in order), fw (first firewall service row), service_rows.

    With ``ids`` only those devices get a list.
    """
    rows = _of_devices(keyed(services, SERVICE_FIELDS), ids).select(
        "rid", "_ord",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in SERVICE_FIELDS])
    lname = F.lower(F.col("name"))
    is_fw = F.lit(False)
    for marker in rules.firewall_service_markers:
        is_fw = is_fw | lname.contains(marker)
    per_device = rows.groupBy("rid").agg(
        F.sort_array(F.collect_list(F.struct("_ord", *SERVICE_FIELDS))).alias("_l"),
        F.min(F.when(is_fw, F.struct("_ord", "status"))).alias("_fw"),
        F.count(F.lit(1)).alias("service_rows"))
    return per_device.select(
        "rid",
        F.transform("_l", lambda x: F.struct(*[x[c].alias(c) for c in SERVICE_FIELDS]))
        .alias("services"),
        F.col("_fw.status").alias("fw_status"),
        "service_rows")
