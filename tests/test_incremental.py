"""Incremental delivery, the check of source tables, and child rows in pages."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from fleetcomply.operators.children import nested_pages
from fleetcomply.plans import queries as q
from fleetcomply.plans.incremental import compare_records, deliver_changes
from fleetcomply.session import materialize
from fleetcomply.sources.delivery import Response, Transport
from fleetcomply.sources.preflight import preflight, source_tables
from fleetcomply.sources.tables import MissingTableError, read_raw
from rows import assert_same_rows, spark_rows

RECORD = "personnelId string, externalId string, alias string, appList array<struct<name:string,version:string>>"


class Refusing(Transport):
    """A sink that refuses records of one alias (a made-up service for the tests)."""

    is_test_sink = True

    def __init__(self, refused=None):
        self.refused = refused

    def post(self, body):
        return Response(422 if json.loads(body)["alias"] == self.refused else 200, "")


def records(spark, folder, rows):
    return materialize(spark.createDataFrame([("email:a@b.c", *r) for r in rows], RECORD), folder)


def test_differences_are_found_field_by_field(spark, scratch_dir):
    before = records(spark, f"{scratch_dir}/a", [("same", None, None), ("gone", "x", []), ("list", "x", [("a", "1"), ("b", None)]),
                                                 ("null", None, []), ("both", "x", None)])
    now = records(spark, f"{scratch_dir}/b", [("same", None, None), ("fresh", "x", []), ("list", "x", [("b", None), ("a", "1")]),
                                              ("null", "", []), ("both", "X", [])])
    assert {r.externalId: (r.change, r.changed_fields) for r in compare_records(before, now).collect()} == {
        "gone": ("removed", []), "fresh": ("new", []), "list": ("changed", ["appList"]), "null": ("changed", ["alias"]),
        "both": ("changed", ["alias", "appList"])}


def test_only_changes_are_sent_and_failures_are_sent_again(spark, scratch_dir):
    run = lambda n, rows, refused=None: deliver_changes(
        spark, records(spark, f"{scratch_dir}/records-{n}", rows), f"{scratch_dir}/store", f"{scratch_dir}/run-{n}", Refusing(refused))
    sent = lambda result: sorted(r.externalId for r in result.receipts.collect())
    assert sent(run(1, [("a", "1", []), ("b", "1", [])])) == ["a", "b"]
    assert sent(run(2, [("a", "1", []), ("b", "1", [])])) == []
    second = [("a", "2", []), ("c", "2", []), ("d", "3", [])]
    refused = run(3, second, refused="2")
    assert sent(refused) == ["a", "c", "d"]
    assert refused.changes.where("change = 'removed'").first().externalId == "b"
    again = run(4, second)
    assert {r.externalId: r.change for r in again.changes.collect()} == {"a": "changed", "c": "new"}
    assert sent(run(5, second)) == []


def test_preflight_reports_absent_tables_and_fails_on_required_ones(spark, sf0001):
    tables = source_tables(spark, sf0001)
    found = {r.table: r for r in preflight(spark, tables | {"services": None, "bitlocker": tables["bitlocker"].where("false")}).collect()}
    assert len(found) == 10 and not found["services"].present and found["services"].rows is None
    assert found["bitlocker"].present and (found["bitlocker"].rows, found["bitlocker"].unknown_ids) == (0, 0)
    with pytest.raises(MissingTableError, match="windows_update"):
        preflight(spark, tables | {"windows_update": None})


def test_pages_hold_all_rows_and_stay_small(spark, odd):
    software = read_raw(spark, odd, "installed_software")
    ids = software.select(F.col("resource_id").alias("rid")).distinct()
    pages = nested_pages(software, ids, positions=50)
    assert pages.agg(F.max(F.size("rows"))).first()[0] <= 50
    back = pages.select(F.explode("rows").alias("row")).select(F.from_json("row", software.schema).alias("r")).select("r.*")
    assert_same_rows(spark_rows(back), spark_rows(software.where("resource_id IS NOT NULL").distinct()))


def test_rows_are_shuffled_once_to_their_pages(spark, capsys):
    rows = spark.createDataFrame([(1, "a", 5), (1, "b", 3), (1, "c", 1200), (2, "d", 4), (1, "e", None), (None, "f", 6)],
                                 "resource_id bigint, name string, _ord bigint")
    ids = spark.createDataFrame([(1,), (1,), (None,)], "rid bigint")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many ids to broadcast
    try:
        pages = nested_pages(rows, ids)
        pages.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len([names for names in shuffled if re.search(r"(row|rows|buf)#", names)]) == 1
    found = {(r.resource_id, r.page): [json.loads(row)["name"] for row in r.rows] for r in pages.collect()}
    assert found == {(1, 0): ["b", "a"], (1, 1): ["c"], (1, None): ["e"]}


def test_nested_records_cover_every_child_table(spark, sf0001):
    counts = {r.table: r.n for r in q.nest_record(spark, sf0001).groupBy("table").agg(F.count_distinct("resource_id").alias("n")).collect()}
    assert len(counts) == 8 and min(counts.values()) > 0
