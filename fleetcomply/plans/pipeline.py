"""The compliance run: users and devices in, accepted compliance records out.

``build_plan`` declares the whole run as lazy DataFrames (users -> employment check ->
device scope -> matching -> child summaries -> payloads -> gates). ``execute`` runs it:
it materializes the users, the devices in scope, the merged records and the gated payloads as
tables in the run folder (cutting lineage so a lost executor recomputes from there, and so the
several outputs and reports do not recompute the joins), writes the raw, payload and rejected outputs as JSON Lines,
delivers accepted records and reports the run funnel and the antivirus state histogram.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcomply.config import DEFAULT_RULES, GATE_REASONS, Rules
from fleetcomply.operators import gates
from fleetcomply.operators.conform import conform_devices, conform_users
from fleetcomply.operators.matching import match_with_fallback
from fleetcomply.operators.personnel import active_users
from fleetcomply.operators.records import attach_children, child_summaries, raw_record
from fleetcomply.operators.records import raw_children as raw_children_of
from fleetcomply.operators.reports import av_state_distribution
from fleetcomply.operators.scope import (
    device_ids,
    name_prefix_filter,
    prefix_condition,
    scope_by_machine,
    scope_by_user,
)
from fleetcomply.operators.signals import payload, sandbox_rewrite, test_overlay
from fleetcomply.session import materialize
from fleetcomply.sources.delivery import Transport, deliver
from fleetcomply.sources.export import run_folder, write_json_lines
from fleetcomply.sources.registry import Inventory
from fleetcomply.sources.tables import arrival_order


class EmptyRunError(RuntimeError):
    """Nothing is left to process at a stage where the run cannot continue."""


@dataclass(frozen=True)
class RunOptions:
    """How a run selects and shapes its records.

    roster: scope devices by the users' roster machine names (no eligibility rules)
    instead of by account name with eligibility rules.
    check_employment: keep only users the HR status marks as current staff.
    user_limit: keep the first N users by arrival order before the check (None or 0: all).
    test_overlay: force the five monitored signals to passing values before the gates.
    sandbox: (old, new) e-mail domains. The employment check then looks up the e-mail under
    the new domain, and personnelId is rewritten to it.
    """

    roster: bool = False
    check_employment: bool = True
    user_limit: int | None = None
    test_overlay: bool = False
    sandbox: tuple[str, str] | None = None


@dataclass
class RunPlan:
    users_loaded: DataFrame
    users: DataFrame
    scoped_unfiltered: DataFrame
    scoped: DataFrame
    pairs: DataFrame
    records: DataFrame
    has_services: bool
    options: RunOptions
    rules: Rules
    inventory: Inventory

    def payloads(self, records: DataFrame | None = None) -> DataFrame:
        out = payload(self.records if records is None else records, self.has_services, self.rules)
        if self.options.test_overlay:
            out = test_overlay(out)
        if self.options.sandbox:
            out = sandbox_rewrite(out, *self.options.sandbox)
        return out

    def stored(self, folder: str) -> RunPlan:
        """The same plan over its users and scoped devices, written once as tables in ``folder``."""
        return _assemble(self.users_loaded, materialize(self.users, f"{folder}/users"),
                         materialize(self.scoped_unfiltered, f"{folder}/scoped"),
                         self.inventory, self.options, self.rules)

    def tagged(self, records: DataFrame | None = None) -> DataFrame:
        return gates.tag_rejections(self.payloads(records), self.rules)


def limit_users(users: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` user rows by ``_ord`` (a top-k, so no global sort); None or 0 keeps all."""
    if not n:
        return users
    return users.orderBy(arrival_order(users).asc_nulls_last()).limit(n)


def build_plan(inventory: Inventory, options: RunOptions = RunOptions(),
               rules: Rules = DEFAULT_RULES) -> RunPlan:
    """Declare the run as lazy frames; nothing is computed here."""
    users_loaded = limit_users(inventory.users, options.user_limit)
    users_c = conform_users(users_loaded)
    if options.roster:
        users_c = users_c.where(F.col("u_machine").isNotNull())
    if options.check_employment:
        if inventory.personnel is None:
            raise EmptyRunError("the employment check needs the personnel table")
        if options.sandbox:
            old, new = (F.lit(domain.lower()) for domain in options.sandbox)
            users_c = users_c.withColumn("u_email", F.replace("u_email", old, new))
        users_c = active_users(users_c, inventory.personnel, rules).drop("employment_status")
    devices_c = conform_devices(inventory.devices, rules)
    unfiltered = (scope_by_machine(devices_c, users_c) if options.roster
                  else scope_by_user(devices_c, users_c))
    return _assemble(users_loaded, users_c, unfiltered, inventory, options, rules)


def _assemble(users_loaded: DataFrame, users_c: DataFrame, unfiltered: DataFrame,
              inventory: Inventory, options: RunOptions, rules: Rules) -> RunPlan:
    """The rest of the plan, from the users to match and the devices before the prefix filter."""
    scoped = name_prefix_filter(unfiltered, rules)
    pairs = match_with_fallback(users_c, scoped)
    summaries = child_summaries(inventory, rules, device_ids(scoped))
    records = attach_children(pairs, summaries)
    return RunPlan(users_loaded=users_loaded, users=users_c, scoped_unfiltered=unfiltered,
                   scoped=scoped, pairs=pairs, records=records,
                   has_services=summaries.has_services, options=options, rules=rules,
                   inventory=inventory)


def run_funnel(plan: RunPlan, tagged: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per-stage row counts of a run, as one lazily evaluated frame (stage, rows)."""
    pairs = plan.pairs if pairs is None else pairs
    matched = pairs.select("d_ord").distinct()
    unmatched = plan.scoped.select("d_ord").distinct().join(matched, "d_ord", "left_anti")
    counts = [
        ("users_loaded", plan.users_loaded),
        ("users_active", plan.users),
        ("devices_scoped", plan.scoped_unfiltered),
        ("devices_unmatched", unmatched),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(s).alias("stage"), "rows")
             for s, df in counts]
    dropped = (plan.scoped_unfiltered.where(~prefix_condition(F.col("d_machine"), plan.rules))
               .agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit("devices_dropped_by_prefix").alias("stage"), "rows"))
    by_reason = tagged.groupBy("rejection_reason").agg(F.count(F.lit(1)).alias("n"))
    stages = [("records_assembled", F.sum("n"))]
    stages += [(f"rejected_{r}", F.sum(F.when(F.col("rejection_reason") == r, F.col("n"))))
               for r in GATE_REASONS]
    stages.append(("accepted", F.sum(F.when(F.col("rejection_reason").isNull(), F.col("n")))))
    gated = by_reason.agg(*[F.coalesce(e, F.lit(0)).cast("bigint").alias(s) for s, e in stages])
    gated_rows = gated.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s, _ in stages])).alias("r")
    ).select("r.*")
    out = parts[0]
    for p in parts[1:] + [dropped, gated_rows]:
        out = out.unionByName(p)
    order = ["users_loaded", "users_active", "devices_scoped", "devices_dropped_by_prefix",
             "records_assembled", "devices_unmatched"] + [f"rejected_{r}" for r in GATE_REASONS] \
        + ["accepted"]
    return out.select("stage", F.col("rows").cast("bigint").alias("rows")).orderBy(
        F.array_position(F.array(*[F.lit(s) for s in order]), F.col("stage")))


@dataclass
class RunResult:
    folder: str
    records: DataFrame
    tagged: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    funnel: DataFrame
    av_states: DataFrame
    receipts: DataFrame | None = None
    absent_tables: list[str] = field(default_factory=list)  # optional tables that were not supplied
    outputs: dict[str, str] = field(default_factory=dict)


def execute(spark: SparkSession, plan: RunPlan, output_dir: str, *,
            transport: Transport | None = None, deliver_records: bool = True,
            test_tag: bool = False, parallelism: int = 10, raw_children: bool = True,
            started: dt.datetime | None = None) -> RunResult:
    """Run the plan: materialize, write outputs, gate, deliver and report.

    Raises EmptyRunError when no user, scoped device or record remains. Delivery is
    skipped when ``deliver_records`` is false or no transport is given; a test-overlay
    run refuses any transport not marked as a test sink. ``raw_children`` also writes the
    child rows attached to the records (``raw_<table>``), flat and keyed by device id.
    """
    if plan.options.test_overlay and deliver_records and transport is not None \
            and not transport.is_test_sink:
        raise PermissionError("forced-pass records may only go to a sink marked as test")
    folder = run_folder(output_dir, started or dt.datetime.now(dt.timezone.utc), test=test_tag)
    plan = plan.stored(f"{folder}/_work")
    records = materialize(plan.records, f"{folder}/_work/records")
    if records.isEmpty():
        # Only an empty run pays for finding out which stage emptied it.
        if plan.users.isEmpty():
            raise EmptyRunError("no users remain after the employment check")
        if plan.scoped.isEmpty():
            raise EmptyRunError("no devices are in scope")
        raise EmptyRunError("no merged records were assembled")
    outputs = {"raw": f"{folder}/raw", "payloads": f"{folder}/payloads"}
    write_json_lines(raw_record(records), outputs["raw"])
    if raw_children:
        for table, rows in raw_children_of(plan.inventory, records).items():
            outputs[f"raw_{table}"] = f"{folder}/raw_{table}"
            write_json_lines(rows, outputs[f"raw_{table}"])
    tagged = materialize(plan.tagged(records), f"{folder}/_work/tagged")
    write_json_lines(tagged.drop("rejection_reason"), outputs["payloads"])
    rejected = gates.rejected(tagged)
    if not rejected.isEmpty():
        outputs["rejected"] = f"{folder}/rejected"
        write_json_lines(rejected, outputs["rejected"])
    if plan.inventory.absent:
        outputs["absent_tables"] = f"{folder}/absent_tables"
        write_json_lines(spark.createDataFrame([(name,) for name in plan.inventory.absent], "table string"),
                         outputs["absent_tables"])
    accepted = gates.accepted(tagged)
    funnel = run_funnel(plan, tagged, records)
    outputs["funnel"] = f"{folder}/funnel"
    write_json_lines(funnel.coalesce(1), outputs["funnel"])
    av_states = av_state_distribution(plan.scoped, plan.inventory.child("antivirus_product"),
                                      plan.rules)
    outputs["av_states"] = f"{folder}/av_states"
    write_json_lines(av_states, outputs["av_states"])
    receipts = None
    if deliver_records and transport is not None:
        outputs["receipts"] = f"{folder}/receipts"
        receipts = deliver(spark, accepted, transport, outputs["receipts"],
                           parallelism=parallelism,
                           require_test_sink=plan.options.test_overlay)
    return RunResult(folder=folder, records=records, tagged=tagged, accepted=accepted,
                     rejected=rejected,
                     funnel=spark.read.schema("stage string, rows bigint").json(outputs["funnel"]),
                     av_states=av_states, receipts=receipts,
                     absent_tables=list(plan.inventory.absent), outputs=outputs)
