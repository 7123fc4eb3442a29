"""Delivering accepted records to the compliance service, and looking up HR status.

Records are sent from the executors: the accepted frame is range-partitioned by
``externalId`` (the partition count caps concurrent requests), each task posts its
records one by one through a ``Transport`` with the retry rules below, and yields one
receipt per record. Receipts are written once and read back, so the sending frame is
evaluated by exactly one action. A task retry can resend records; the service upserts
by ``externalId``, so a resend replaces rather than duplicates.

Retry rules (both delivery and lookup): at most ``attempts`` tries, waiting
``delays[i]`` seconds between them; 429 waits ``Retry-After`` when given. Delivery:
below 400 is success, other 4xx fail at once, 5xx and exceptions retry. Lookup:
below 400 is found, 404 is not found, other 4xx are errors without retry, 5xx and
connection errors retry.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcomply.session import ship_package

# Records that a sending task holds in Python at a time: each carries the device's whole app and service lists.
RECORDS_AT_A_TIME = 500
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
RECEIPT_DDL = ("part int, seq bigint, externalId string, personnelId string, alias string, "
               "ok boolean, status int, attempts int, error string")
STATUS_DDL = "email string, employment_status string, lookup_error boolean, checked_at timestamp"


@dataclass(frozen=True)
class Response:
    status: int
    text: str = ""
    retry_after: float | None = None


class Transport:
    """Sends one request. Implementations must be picklable (they run on executors)."""

    is_test_sink: bool = False

    def post(self, body: str) -> Response:
        raise NotImplementedError

    def get(self, key: str) -> Response:
        raise NotImplementedError


@dataclass
class HttpTransport(Transport):
    """JSON over HTTP(S) with a bearer token."""

    post_url: str
    token: str
    lookup_url: str | None = None
    timeout: float = 30.0
    is_test_sink: bool = False

    def _call(self, req: urllib.request.Request) -> Response:
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as r:
                return Response(r.status, r.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as e:
            retry = e.headers.get("Retry-After") if e.headers else None
            return Response(e.code, e.read().decode("utf-8", "replace"),
                            float(retry) if retry and retry.isdigit() else None)

    def post(self, body: str) -> Response:
        req = urllib.request.Request(
            self.post_url, data=body.encode("utf-8"), method="POST",
            headers={"Authorization": f"Bearer {self.token}",
                     "Content-Type": "application/json"})
        return self._call(req)

    def get(self, key: str) -> Response:
        if not self.lookup_url:
            raise ValueError("no lookup_url configured")
        url = self.lookup_url.format(email=urllib.parse.quote(key))
        req = urllib.request.Request(url, headers={"Authorization": f"Bearer {self.token}"})
        return self._call(req)


@dataclass
class ValidatingTransport(Transport):
    """A pre-flight sink: checks each record against the service's rules without sending.

    Answers 200 for a record the service would accept and 422 with the first problem
    otherwise. Useful to rehearse a delivery run end to end.
    """

    required: tuple[str, ...] = ("personnelId", "externalId", "platformName", "appList")
    is_test_sink: bool = True

    def post(self, body: str) -> Response:
        try:
            record = json.loads(body)
        except ValueError:
            return Response(400, "body is not JSON")
        for name in self.required:
            if record.get(name) in (None, "", []):
                return Response(422, f"{name} is missing")
        pid = record["personnelId"]
        if not (pid.startswith("email:") and "@" in pid):
            return Response(422, "personnelId is not an email: key")
        return Response(200, "ok")


@dataclass(frozen=True)
class RetryPolicy:
    attempts: int = 3
    delays: tuple[float, ...] = (5.0, 15.0)

    def delay(self, attempt: int, response: Response | None) -> float:
        if response is not None and response.status == 429 and response.retry_after is not None:
            return response.retry_after
        return self.delays[min(attempt - 1, len(self.delays) - 1)] if self.delays else 0.0


@dataclass
class Outcome:
    ok: bool
    status: int | None
    attempts: int
    error: str | None = None
    text: str = ""


def send_with_retries(send: Callable[[], Response], policy: RetryPolicy, *,
                      lookup: bool = False, sleep: Callable[[float], None] = time.sleep) -> Outcome:
    """Apply the retry rules to one request. ``lookup`` selects the lookup rules."""
    last_error = None
    last = None
    for attempt in range(1, policy.attempts + 1):
        try:
            last = send()
        except (OSError, TimeoutError) as exc:
            last, last_error = None, f"{type(exc).__name__}: {exc}"
        except Exception as exc:
            if lookup:
                return Outcome(False, None, attempt, f"{type(exc).__name__}: {exc}")
            last, last_error = None, f"{type(exc).__name__}: {exc}"
        if last is not None:
            if last.status < 400:
                return Outcome(True, last.status, attempt, None, last.text)
            if last.status == 404 and lookup:
                return Outcome(False, 404, attempt, None, last.text)
            if 400 <= last.status < 500 and last.status != 429:
                return Outcome(False, last.status, attempt, f"HTTP {last.status}: {last.text}")
            last_error = f"HTTP {last.status}: {last.text}"
        if attempt < policy.attempts:
            sleep(policy.delay(attempt, last))
    return Outcome(False, last.status if last is not None else None, policy.attempts, last_error)


def _sender(transport: Transport, policy: RetryPolicy) -> Callable[[Iterator[pd.DataFrame]],
                                                                   Iterator[pd.DataFrame]]:
    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        seq = 0
        for pdf in batches:
            rows = []
            for ext, pid, alias, body in zip(pdf["externalId"], pdf["personnelId"],
                                             pdf["alias"], pdf["body"]):
                out = send_with_retries(lambda b=body: transport.post(b), policy)
                rows.append((part, seq, ext, pid, alias, out.ok, out.status, out.attempts,
                             out.error))
                seq += 1
            yield pd.DataFrame(rows, columns=["part", "seq", "externalId", "personnelId",
                                              "alias", "ok", "status", "attempts", "error"])
    return send_partition


def deliver(spark: SparkSession, accepted: DataFrame, transport: Transport, receipts_path: str,
            *, parallelism: int = 10, policy: RetryPolicy = RetryPolicy(),
            require_test_sink: bool = False) -> DataFrame:
    """Send every accepted record; write and return one receipt per record.

    ``parallelism`` is the number of sending tasks, so at most that many requests are in
    flight. With ``require_test_sink`` the call refuses a transport not marked as a test
    sink, before anything is sent.
    """
    if require_test_sink and not transport.is_test_sink:
        raise PermissionError("forced-pass records may only go to a sink marked as test")
    ship_package(spark)
    bodies = (accepted.repartitionByRange(max(1, parallelism), "externalId")
              .sortWithinPartitions("externalId")
              .select("externalId", "personnelId", "alias",
                      F.to_json(F.struct(*accepted.columns), {"ignoreNullFields": "false"})
                      .alias("body")))
    receipts = bodies.mapInPandas(_sender(transport, policy), RECEIPT_DDL)
    usual = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(RECORDS_AT_A_TIME))
    try:
        receipts.write.mode("errorifexists").parquet(receipts_path)
    finally:
        spark.conf.set(BATCH_CONF, usual)
    return spark.read.parquet(receipts_path)


def with_positions(receipts: DataFrame) -> DataFrame:
    """Receipts with ``position``: the 0-based send order across all tasks.

    Offsets come from a per-task row count, a frame bounded by the number of sending
    tasks, so the broadcast below has a fixed size bound.
    """
    per_part = receipts.groupBy("part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.select(
        "part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_offset"))
    return (receipts.join(F.broadcast(offsets), "part")
            .withColumn("position", F.col("_offset") + F.col("seq")).drop("_offset"))


def delivery_summary(receipts: DataFrame) -> DataFrame:
    """One row: records sent (total), accepted by the service (pushed) and failed."""
    return receipts.agg(F.count(F.lit(1)).alias("total"),
                        F.count_if(F.col("ok")).alias("pushed"),
                        F.count_if(~F.col("ok")).alias("failed"))


def delivery_errors(receipts: DataFrame, shown: int = 20) -> DataFrame:
    """The first ``shown`` failed records by position, with how many more failed."""
    failed = with_positions(receipts).where(~F.col("ok"))
    more = F.greatest(failed.agg(F.count(F.lit(1))).scalar() - F.lit(shown), F.lit(0))
    top = failed.orderBy("position").limit(shown)
    return top.select("position", "externalId", "personnelId", "alias", "status", "attempts",
                      "error", more.alias("not_shown"))


def lookup_statuses(spark: SparkSession, emails: DataFrame, transport: Transport, path: str, *,
                    parallelism: int = 5, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Look up each distinct e-mail once and write the ``personnel`` table.

    ``emails`` has a column ``email``. Not found gives a row with null status and no
    error; failed lookups set ``lookup_error``. Reading the written table back keeps the
    lookups to one pass.
    """
    ship_package(spark)
    distinct = emails.select("email").where(F.col("email").contains("@")).distinct()

    def lookup_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for email in pdf["email"]:
                out = send_with_retries(lambda e=email: transport.get(e), policy, lookup=True)
                status = None
                if out.ok:
                    try:
                        status = json.loads(out.text or "{}").get("employmentStatus")
                    except ValueError:
                        status = None
                error = (not out.ok) and out.status != 404
                rows.append((email, status, bool(error), pd.Timestamp.now(tz="UTC")))
            yield pd.DataFrame(rows, columns=["email", "employment_status", "lookup_error",
                                              "checked_at"])

    looked = distinct.repartition(max(1, parallelism)).mapInPandas(lookup_partition, STATUS_DDL)
    looked.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
