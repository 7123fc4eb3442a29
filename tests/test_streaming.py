"""Streaming jobs: live app lists and the restartable batched run, with stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from fleetcomply.plans import queries as q
from fleetcomply.plans.pipeline import execute
from fleetcomply.session import materialize_once
from fleetcomply.sources.delivery import ValidatingTransport
from fleetcomply.sources.tables import read_raw
from fleetcomply.streaming.app_lists import current_app_lists, run_app_list_stream
from rows import assert_same_rows, spark_rows


def test_app_list_stream_survives_a_stop(spark, sf0001, scratch_dir):
    software = read_raw(spark, sf0001, "installed_software")
    landing = f"{scratch_dir}/landing"
    # Late rows land in the last file, out of scan-time order.
    software.repartitionByRange(5, "_ord").write.parquet(landing)
    state = f"{scratch_dir}/state"
    assert run_app_list_stream(spark, landing, software.schema, state, max_batches=2) == 2
    assert run_app_list_stream(spark, landing, software.schema, state) == 3
    assert run_app_list_stream(spark, landing, software.schema, state) == 0
    assert_same_rows(spark_rows(current_app_lists(spark, state)), spark_rows(q.app_lists(spark, sf0001)))


def test_incomplete_table_is_not_taken_for_the_whole(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    spark.range(100).repartition(4).write.parquet(path)
    os.rename(f"{path}/_SUCCESS", f"{scratch_dir}/marker")  # as an interrupted write leaves it
    assert materialize_once(spark.range(7), path).count() == 7
    assert materialize_once(spark.range(9), path).count() == 7


def test_app_list_stream_keeps_no_state_that_grows(spark, scratch_dir):
    schema = "ResourceID long, product_name_0 string, product_version_0 string, _ord long"
    for i, rows in enumerate([[(1, "b", "1", 5), (1, "a", None, 7)], [(1, "a", None, 2), (1, "b", "1", 9)]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/in/part={i}")
    types = spark.read.parquet(f"{scratch_dir}/in/part=0").schema
    assert run_app_list_stream(spark, f"{scratch_dir}/in", types, f"{scratch_dir}/out") == 2
    assert [tuple(a)[:2] for a in current_app_lists(spark, f"{scratch_dir}/out").first().apps] == [("a", "Unknown"), ("b", "1")]
    assert not os.path.exists(f"{scratch_dir}/out/checkpoint/state")
