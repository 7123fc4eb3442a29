"""Run-level invariants: partitioning independence, reconciling counts, empty runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetcomply.plans import queries as q
from fleetcomply.plans.pipeline import EmptyRunError, RunOptions, build_plan, execute
from fleetcomply.sources.registry import load_inventory
from inventory import device, write_tables
from rows import assert_same_rows, spark_rows


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    before = spark_rows(q.accepted_records(spark, sf0001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = spark_rows(q.accepted_records(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(after, before)


def test_accepted_plus_rejected_is_all_payloads(spark, sf0001):
    tagged = q.compliance_dry_run(spark, sf0001)
    accepted = tagged.where(F.col("rejection_reason").isNull())
    ids = [r.externalId for r in accepted.collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    funnel = {r.stage: r.rows for r in q.run_funnel(spark, sf0001).collect()}
    rejected = sum(v for k, v in funnel.items() if k.startswith("rejected_"))
    assert funnel["records_assembled"] == rejected + funnel["accepted"] == tagged.count()
    assert funnel["accepted"] == len(ids)


def test_overlay_accepts_the_same_records(spark, sf0001):
    plain = sorted(r.externalId for r in q.compliance_sync(spark, sf0001).collect())
    forced = q.compliance_test_push(spark, sf0001)
    assert sorted(r.externalId for r in forced.collect()) == plain
    assert forced.where(~F.col("antivirusEnabled") | (F.col("screenLockTime") != 15)).count() == 0


def test_run_without_users_fails(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [], [device(1, "NW1", "ann", ord_=1)])
    plan = build_plan(load_inventory(spark, folder), RunOptions())
    with pytest.raises(EmptyRunError):
        execute(spark, plan, str(tmp_path / "out"))


def test_personnel_counts_add_up(spark, sf0001):
    counts = q.personnel_counts(spark, sf0001).first()
    users = spark.read.parquet(f"{sf0001}/users.parquet").count()
    assert counts.active + counts.excluded + counts.errored == users


def test_approximate_reports_stay_close(spark, sf0001):
    exact = {r.product_name: r.devices for r in q.software_install_counts(spark, sf0001).collect()}
    approx = {r.product_name: r.devices_approx for r in q.software_devices_approx(spark, sf0001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_app_count_quantiles_are_exact_for_small_groups(spark, sf0001):
    accepted = q.compliance_sync(spark, sf0001)
    got = {r.platformName: (r.p50, r.p90, r.p99) for r in q.app_count_quantiles(spark, sf0001).collect()}
    import math

    for platform, (p50, p90, p99) in got.items():
        n = sorted(r.n for r in accepted.where(F.col("platformName") == platform)
                   .select(F.size("appList").alias("n")).collect())
        if len(n) < 100:
            assert (p50, p90, p99) == tuple(n[math.ceil(p * len(n)) - 1] for p in (0.5, 0.9, 0.99))


def test_identity_clusters_match_brute_force(spark, sf0001):
    clusters = {r.resource_id: (r.cluster_id, r.cluster_size)
                for r in q.device_identity_clusters(spark, sf0001).collect()}
    devices = spark.read.parquet(f"{sf0001}/devices.parquet").collect()
    adapters = spark.read.parquet(f"{sf0001}/network_adapter.parquet").collect()
    from fleetcomply.plans.reference_sql import PLACEHOLDERS

    placeholders = eval(PLACEHOLDERS.replace("(", "[").replace(")", "]"))
    tok = ("null", "NULL", "Null")
    nodes = {d.ResourceID for d in devices if d.ResourceID is not None}
    keys = {}
    for d in devices:
        if d.ResourceID is None:
            continue
        s = d.SerialNumber if d.SerialNumber not in tok else None
        if s and s.strip().lower() not in placeholders:
            keys.setdefault(("s", s), set()).add(d.ResourceID)
        a = d.AADDeviceID if d.AADDeviceID not in tok else None
        if a and a != "None":
            keys.setdefault(("a", a), set()).add(d.ResourceID)
    for a in adapters:
        m = a.MACAddress0 if a.MACAddress0 not in tok else None
        if m and a.ResourceID in nodes:
            keys.setdefault(("m", m), set()).add(a.ResourceID)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for ids in keys.values():
        ids = sorted(ids)
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert clusters == expected


def test_text_tables_give_the_same_payloads(spark, sf0001, tmp_path):
    """Exports that carry every cell as text (booleans, ids and _ord included) agree."""
    import glob
    import os

    for path in glob.glob(os.path.join(sf0001, "*.parquet")):
        df = spark.read.parquet(path)
        as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        as_text.write.parquet(str(tmp_path / os.path.basename(path)))
    typed = spark_rows(q.compliance_dry_run(spark, sf0001))
    text = spark_rows(q.compliance_dry_run(spark, str(tmp_path)))
    assert_same_rows(text, typed)
