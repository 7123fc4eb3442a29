"""File sources, the keyed snapshot, SQL and JSON outputs."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from fleetcomply.operators.signals import PAYLOAD_DDL
from fleetcomply.plans import queries as q
from fleetcomply.sources.files import read_csv_parts, read_roster
from fleetcomply.sources.snapshot import current_version, upsert, write_snapshot
from fleetcomply.sources.sql import sql_query


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_parts_drop_header_rows_anywhere(spark, scratch_dir):
    # Two made-up export parts; the header repeats inside the second part.
    _write(f"{scratch_dir}/csv/part-0.csv", 'a,b\n1,"x, y"\nNULL,""\n')
    _write(f"{scratch_dir}/csv/part-1.csv", 'a,b\n2,"line\nbreak"\na,b\n3,Null\n"say ""hi""",nULL\n')
    rows = sorted(map(repr, ((r.a, r.b) for r in read_csv_parts(spark, f"{scratch_dir}/csv",
                                                                ["a", "b"]).collect())))
    assert rows == sorted(map(repr, [("1", "x, y"), (None, ""), ("2", "line\nbreak"), ("3", None),
                                     ('say "hi"', "nULL")]))


def test_roster_drops_unnamed_columns_and_filters(spark, scratch_dir):
    # A made-up roster file with two unnamed columns.
    _write(f"{scratch_dir}/roster/roster.csv",
           'id,name,"",Netbios_Name0,""\n1,ann,x,NW1,\n2,"",y,nw1,\n3,cy,,,\n4,dee,z,NW1,\n')
    all_rows = read_roster(spark, f"{scratch_dir}/roster", types={"id": "bigint"})
    assert all_rows.columns == ["id", "name", "Netbios_Name0"]
    assert all_rows.count() == 4 and dict(all_rows.dtypes)["id"] == "bigint"
    names = spark.createDataFrame([("NW1",)], "name string")
    kept = read_roster(spark, f"{scratch_dir}/roster", types={"id": "bigint"}, machine_names=names)
    assert sorted(r.id for r in kept.collect()) == [1, 4]
    assert [r.name for r in all_rows.where("id = 2").collect()] == [""]


def test_upsert_laws(spark, scratch_dir):
    old = spark.createDataFrame([("a", 1), ("b", 1), ("B", 1)], "externalId string, v int")
    new = spark.createDataFrame([("b", 2), ("c", 2)], "externalId string, v int")
    once = upsert(old, new)
    assert sorted(map(tuple, once.collect())) == [("B", 1), ("a", 1), ("b", 2), ("c", 2)]
    twice = upsert(once, new)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    root = f"file://{scratch_dir}/snap"
    first = write_snapshot(spark, root, new, initial=old)
    v1 = current_version(spark, root)
    second = write_snapshot(spark, root, new)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert current_version(spark, root) != v1 and spark.read.parquet(v1).count() == 4


def test_interrupted_snapshot_is_not_current(spark, scratch_dir):
    root = f"{scratch_dir}/snap"
    one = spark.createDataFrame([("a", 1)], "externalId string, v int")
    write_snapshot(spark, root, one)
    before = current_version(spark, root)
    one.write.parquet(f"{root}/v000002")
    os.rename(f"{root}/v000002/_SUCCESS", f"{scratch_dir}/marker")  # as an interrupted write leaves it
    assert current_version(spark, root) == before
    write_snapshot(spark, root, spark.createDataFrame([("b", 2)], "externalId string, v int"))
    assert current_version(spark, root) == f"{root}/v000003"
    assert spark.read.parquet(f"{root}/v000003").count() == 2


def test_sql_returns_text(spark, sf0001):
    df = sql_query(spark, sf0001, "SELECT count(*) AS n, 'NULL' AS t FROM devices WHERE _ord < :k",
                   {"k": 10})
    row = df.first()
    assert dict(df.dtypes) == {"n": "string", "t": "string"} and row.n == "10" and row.t is None


def test_payload_schema(spark, sf0001):
    from pyspark.sql.types import _parse_datatype_string

    df = q.device_payload(spark, sf0001)
    assert df.schema.simpleString() == _parse_datatype_string(PAYLOAD_DDL).simpleString()
    assert df.where(F.size("browserExtensions") != 0).count() == 0


def test_run_outputs_are_complete(spark, sf0001, scratch_dir):
    from fleetcomply.plans.pipeline import RunOptions, build_plan, execute
    from fleetcomply.sources import delivery
    from fleetcomply.sources.registry import load_inventory

    plan = build_plan(load_inventory(spark, sf0001), RunOptions())
    result = execute(spark, plan, f"{scratch_dir}/runs", transport=delivery.ValidatingTransport(),
                     test_tag=False)
    out = result.outputs
    assert {"raw", "payloads", "funnel", "av_states", "receipts", "raw_installed_software",
            "raw_windows_update"} <= set(out)
    raw = spark.read.json(out["raw"])
    assert raw.count() == result.records.count()
    software = spark.read.json(out["raw_installed_software"])
    per_device = {r.resource_id: r.n for r in software.groupBy("resource_id").count()
                  .withColumnRenamed("count", "n").collect()}
    for r in raw.select("resource_id", "installed_software_rows").distinct().collect():
        assert per_device.get(r.resource_id, 0) == r.installed_software_rows
    receipts = result.receipts.count()
    assert receipts == result.accepted.count()
    payloads = spark.read.schema(PAYLOAD_DDL).json(out["payloads"])
    assert payloads.count() == result.tagged.count()
