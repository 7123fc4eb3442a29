"""Periods in dated rows, and accounts one typing error apart, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from fleetcomply.operators.near_accounts import near_accounts
from fleetcomply.operators.periods import encryption_gaps, service_outages

START = dt.datetime(2026, 3, 1, 23, 59, 50)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def seconds(moment):
    return None if moment is None else int((moment - START).total_seconds())


def outages(spark, rows):
    log = spark.createDataFrame([(n, "deliver", t, status, at(s)) for n, (s, status, t) in enumerate(rows)],
                                "_ord long, operation string, target string, http_status long, sent_at timestamp")
    found = service_outages(log.unionByName(log.where("_ord % 3 = 0"))).collect()
    return sorted((seconds(r.started_at), seconds(r.ended_at), r.failures, r.targets, r.attempts) for r in found)


def test_an_outage_lasts_as_long_as_failures_follow_closely(spark):
    long_one = [(s, 503, f"t{s % 4}") for s in range(0, 301, 15)]  # five minutes, across many pieces of time
    hits = [(7, 200, "a"), (150, 429, "a"), (300, 200, None), (301, 200, "a")]
    later = [(316, None, None), (900, 500, "b"), (900, 200, "b"), (916, 500, "b")]
    rows = later + hits + long_one  # the newest arrive first
    assert outages(spark, rows) == [(0, 300, 21, 4, 24), (316, 316, 1, 0, 1), (900, 900, 1, 1, 2), (916, 916, 1, 1, 1)]
    assert outages(spark, hits) == []


def plain_gaps(scans):
    """Gaps of one drive from (second, _ord, encrypted) scans, by a loop."""
    newest = {s: on for s, _, on in sorted(scans)}
    found, open_gap = [], None
    for s, on in sorted(newest.items()):
        if on and open_gap:
            found.append((open_gap[0], open_gap[1], s, open_gap[2]))
            open_gap = None
        elif not on:
            open_gap = (open_gap[0], s, open_gap[2] + 1) if open_gap else (s, s, 1)
    return found + ([(open_gap[0], open_gap[1], None, open_gap[2])] if open_gap else [])


def test_gaps_equal_a_plain_loop(spark):
    rng = random.Random(5)
    scans = {drive: [(rng.randrange(60) * 86400 * 5, n * 3 + i, rng.random() < 0.4) for n in range(70)]
             for i, drive in enumerate(("C:", "D:", "E:"))}
    rows = [(7, drive.lower() if drive != "C:" else "", "1", "100" if on else "57", n, at(s))
            for drive, found in scans.items() for s, n, on in found]
    rows.append((None, "C:", "0", "0", 999, at(0)))
    table = spark.createDataFrame(rows, "ResourceID long, DriveLetter string, ProtectionStatus string, "
                                        "EncryptionPercentage string, _ord long, timestamp0 timestamp")
    got = sorted(((r.drive, seconds(r.unencrypted_from), seconds(r.last_seen), seconds(r.encrypted_at), r.scans)
                  for r in encryption_gaps(table).collect()), key=str)
    assert got == sorted(((drive, *gap) for drive, found in scans.items() for gap in plain_gaps(found)), key=str)


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_accounts_are_never_sent_whole(spark, capsys):
    users = spark.createDataFrame([("anna", "corp", 1)], "u_name string, u_domain string, u_ord long")
    devices = spark.createDataFrame([("ana", "corp", 1)], "d_user string, d_domain string, d_ord long")
    near_accounts(users, devices).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_near_accounts_equal_brute_force(spark):
    names = ["".join(p) for n in range(1, 5) for p in itertools.product("aé😀", repeat=n)]
    rng = random.Random(3)
    users = [(n, rng.choice(("CORP", "lab", None)), i) for i, n in enumerate(rng.sample(names, 40))]
    devices = [(f" {n.upper()} ", rng.choice(("corp", "LAB", "")), i) for i, n in enumerate(rng.sample(names, 80))]
    devices += [("  ", "corp", 200), (None, "corp", 201), devices[0]]
    found = near_accounts(spark.createDataFrame(users, "u_name string, u_domain string, u_ord long"),
                          spark.createDataFrame(devices, "d_user string, d_domain string, d_ord long"))
    taken = {n for n, _, _ in users}
    expected = {((d or "").lower(), n.strip().lower(), u) for n, d, _ in devices if n and n.strip() for u, e, _ in users
                if (d or "").lower() == (e or "").lower() and n.strip().lower() not in taken and one_apart(n.strip().lower(), u)}
    rows = found.collect()
    assert expected and len(rows) == len(expected)
    assert {(r.domain, r.device_name, r.user_name) for r in rows} == expected
    assert found.agg(F.max("devices"), F.max("users")).first() == (1, 1)
