"""Plan checks: no cross products or Python UDFs in the jobs, filters reach the scan."""

from __future__ import annotations

import re

import pytest

from fleetcomply.plans import queries as q

LAZY_JOBS = [
    "device_payload", "accepted_records", "device_features", "merged_records", "attach_single",
    "attach_many", "fallback_matches", "users_without_devices", "unmatched_device_rows",
    "top_av_states", "software_install_counts", "software_devices_approx", "child_coverage",
    "status_lookup", "personnel_counts", "registry_load", "scope_software_by_id",
    "fleet_compliance_summary", "user_compliance_rollup", "app_count_quantiles",
    "department_compliance_gaps", "stale_inventory_report", "minimum_compliance_slice",
    "duplicate_external_ids", "app_lists", "detect_antivirus_apps", "registered_antivirus",
]
FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_no_cross_product_or_python(spark, sf0001, job):
    assert not FORBIDDEN.findall(_plan(getattr(q, job)(spark, sf0001)))


def test_eligibility_reaches_the_scan(spark, sf0001):
    plan = _plan(q.eligible_devices(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "is_assigned_to_user0" in scan.split("DataFilters:")[1]


def test_payload_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(q.device_payload(spark, sf0001))
    software_scans = [line for line in plan.splitlines()
                      if "FileScan parquet" in line and "installed_software" in line]
    assert software_scans and all("publisher_0" not in line and "install_date_0" not in line
                                  for line in software_scans)
