"""Delivery and lookup retry rules, with an in-process transport (no network)."""

from __future__ import annotations

from dataclasses import dataclass, field

import pytest
from pyspark.sql import functions as F

from fleetcomply.sources import delivery as dv


class Scripted(dv.Transport):
    """Answers each call with the next scripted status (made-up responses for the tests)."""

    def __init__(self, statuses, retry_after=None):
        self.statuses = list(statuses)
        self.calls = 0
        self.retry_after = retry_after

    def _next(self):
        status = self.statuses[min(self.calls, len(self.statuses) - 1)]
        self.calls += 1
        if isinstance(status, Exception):
            raise status
        return dv.Response(status, "{}", self.retry_after)

    def post(self, body):
        return self._next()

    def get(self, key):
        return self._next()


def _send(statuses, lookup=False, retry_after=None):
    waits = []
    t = Scripted(statuses, retry_after)
    out = dv.send_with_retries(lambda: t.post("{}"), dv.RetryPolicy(), lookup=lookup,
                               sleep=waits.append)
    return out, waits, t.calls


def test_delivery_succeeds_on_third_attempt():
    out, waits, calls = _send([500, 429, 200])
    assert out.ok and out.attempts == 3 and calls == 3 and waits == [5.0, 15.0]


def test_delivery_client_error_is_permanent():
    out, waits, calls = _send([400])
    assert not out.ok and out.attempts == 1 and out.status == 400 and waits == []


def test_delivery_gives_up_after_three_server_errors():
    out, waits, calls = _send([500, 500, 500])
    assert not out.ok and out.attempts == 3 and calls == 3 and "500" in out.error


def test_rate_limit_waits_for_retry_after():
    out, waits, _ = _send([429, 200], retry_after=2.0)
    assert out.ok and waits == [2.0]


def test_delivery_retries_exceptions():
    out, _, calls = _send([ConnectionError("reset"), 201])
    assert out.ok and calls == 2


def test_lookup_not_found_and_errors():
    out, _, calls = _send([404], lookup=True)
    assert not out.ok and out.status == 404 and out.error is None and calls == 1
    out, _, calls = _send([401], lookup=True)
    assert not out.ok and out.status == 401 and calls == 1
    out, _, calls = _send([ValueError("bad")], lookup=True)
    assert not out.ok and calls == 1
    out, _, calls = _send([TimeoutError(), 200], lookup=True)
    assert out.ok and calls == 2


@dataclass
class RejectOdd(dv.Transport):
    """Accepts records with an even numeric key and rejects the others (made up for the test)."""

    is_test_sink: bool = True
    seen: list = field(default_factory=list)

    def post(self, body):
        import json

        key = json.loads(body)["externalId"]
        return dv.Response(200 if int(key) % 2 == 0 else 422, "odd key")


def test_deliver_writes_one_receipt_per_record(spark, scratch_dir):
    accepted = spark.range(50).select(F.col("id").cast("string").alias("externalId"),
                                      F.lit("email:a@b").alias("personnelId"),
                                      F.lit("NW1").alias("alias"))
    receipts = dv.deliver(spark, accepted, RejectOdd(), f"{scratch_dir}/receipts", parallelism=4,
                          policy=dv.RetryPolicy(attempts=1))
    summary = dv.delivery_summary(receipts).first()
    assert (summary.total, summary.pushed, summary.failed) == (50, 25, 25)
    errors = dv.delivery_errors(receipts, shown=20).collect()
    assert len(errors) == 20 and {e.not_shown for e in errors} == {5}
    positions = [r.position for r in dv.with_positions(receipts).collect()]
    assert sorted(positions) == list(range(50))


def test_test_overlay_refuses_live_sink(spark, scratch_dir):
    accepted = spark.range(1).select(F.lit("1").alias("externalId"), F.lit("p").alias("personnelId"),
                                     F.lit("a").alias("alias"))
    live = dv.HttpTransport(post_url="https://service.invalid/devices", token="made-up")
    with pytest.raises(PermissionError):
        dv.deliver(spark, accepted, live, f"{scratch_dir}/r", require_test_sink=True)


def test_validating_sink_checks_records():
    sink = dv.ValidatingTransport()
    ok = sink.post('{"personnelId": "email:a@b.c", "externalId": "1", "platformName": "WINDOWS", '
                   '"appList": [{"name": "x"}]}')
    bad = sink.post('{"personnelId": "a", "externalId": "1", "platformName": "WINDOWS", "appList": [1]}')
    assert ok.status == 200 and bad.status == 422


@dataclass
class Directory(dv.Transport):
    """An in-process HR directory (made-up people for the test)."""

    is_test_sink: bool = True

    def get(self, key):
        if key.startswith("gone"):
            return dv.Response(404, "")
        if key.startswith("locked"):
            return dv.Response(401, "no")
        return dv.Response(200, '{"employmentStatus": "CURRENT_EMPLOYEE"}')


def test_lookup_statuses_builds_the_personnel_table(spark, scratch_dir):
    emails = spark.createDataFrame([("ann@x.example",), ("ann@x.example",), ("gone@x.example",),
                                    ("locked@x.example",), ("no-at-sign",)], "email string")
    table = dv.lookup_statuses(spark, emails, Directory(), f"{scratch_dir}/personnel",
                               policy=dv.RetryPolicy(attempts=2, delays=(0.0,)))
    got = {r.email: (r.employment_status, r.lookup_error) for r in table.collect()}
    assert got == {"ann@x.example": ("CURRENT_EMPLOYEE", False), "gone@x.example": (None, False),
                   "locked@x.example": (None, True)}


def test_sending_tasks_hold_few_records_at_a_time(spark, scratch_dir, monkeypatch):
    def count_records(transport, policy):
        def sizes(batches):
            for i, batch in enumerate(batches):
                yield batch[["externalId", "personnelId", "alias"]].head(1).assign(
                    part=0, seq=i, ok=True, status=200, attempts=len(batch), error=None)[dv.RECEIPT_DDL.replace(",", "").split()[::2]]
        return sizes

    usual = spark.conf.get(dv.BATCH_CONF)
    monkeypatch.setattr(dv, "_sender", count_records)
    records = spark.range(1200).select(*[F.col("id").cast("string").alias(c) for c in ("externalId", "personnelId", "alias")])
    held = dv.deliver(spark, records, dv.ValidatingTransport(), f"{scratch_dir}/sizes", parallelism=1)
    assert sorted(r.attempts for r in held.collect()) == [200, 500, 500]
    assert spark.conf.get(dv.BATCH_CONF) == usual
