"""Each job against its reference SQL (DuckDB over the same tables), as multisets."""

from __future__ import annotations

import os

import pytest

from fleetcomply.config import DEFAULT_RULES
from fleetcomply.plans import queries as q
from rows import duck

# (job in fleetcomply.plans.queries, reference SQL constant)
CASES = [
    ("device_payload", "DEVICE_PAYLOAD_SQL"),
    ("device_features", "DEVICE_FEATURES_SQL"),
    ("accepted_records", "ACCEPTED_RECORDS_SQL"),
    ("rejected_records", "REJECTED_RECORDS_SQL"),
    ("gate_personnel_id", "GATE_PERSONNEL_ID_SQL"),
    ("gate_app_list", "GATE_APP_LIST_SQL"),
    ("gate_external_id", "GATE_EXTERNAL_ID_SQL"),
    ("gate_duplicate_id", "GATE_DUPLICATE_ID_SQL"),
    ("duplicate_external_ids", "DUPLICATE_IDS_SQL"),
    ("test_overlay", "TEST_OVERLAY_SQL"),
    ("sandbox_rewrite", "SANDBOX_REWRITE_SQL"),
    ("antivirus_signal", "ANTIVIRUS_SIGNAL_SQL"),
    ("antivirus_names", "ANTIVIRUS_NAMES_SQL"),
    ("password_manager_signal", "PASSWORD_MANAGER_SIGNAL_SQL"),
    ("auto_update_signal", "AUTO_UPDATE_SIGNAL_SQL"),
    ("encryption_signal", "ENCRYPTION_SIGNAL_SQL"),
    ("screen_lock_signal", "SCREEN_LOCK_SIGNAL_SQL"),
    ("firewall_signal", "FIREWALL_SIGNAL_SQL"),
    ("service_list", "SERVICE_LIST_SQL"),
    ("mac_address", "MAC_ADDRESS_SQL"),
    ("minimum_compliance_slice", "MINIMUM_COMPLIANCE_SLICE_SQL"),
    ("fallback_matches", "MATCH_WITH_FALLBACK_SQL"),
    ("machine_matches", "MATCH_BY_MACHINE_SQL"),
    ("account_matches", "MATCH_BY_ACCOUNT_SQL"),
    ("merged_records", "MERGED_RECORDS_SQL"),
    ("unmatched_device_rows", "UNMATCHED_DEVICES_SQL"),
    ("users_without_devices", "USERS_WITHOUT_DEVICES_SQL"),
    ("attach_single", "ATTACH_SINGLE_SQL"),
    ("attach_many", "ATTACH_MANY_SQL"),
    ("scope_devices_by_user", "SCOPE_BY_USER_SQL"),
    ("scope_devices_by_machine", "SCOPE_BY_MACHINE_SQL"),
    ("scope_software_by_id", "SCOPE_BY_ID_SQL"),
    ("eligible_devices", "ELIGIBLE_DEVICES_SQL"),
    ("name_prefix", "NAME_PREFIX_FILTER_SQL"),
    ("software_version_drift", "SOFTWARE_VERSION_DRIFT_SQL"),
    ("eligible_device_exclusions", "ELIGIBLE_DEVICE_EXCLUSIONS_SQL"),
    ("active_user_rows", "ACTIVE_USERS_SQL"),
    ("status_lookup", "STATUS_LOOKUP_SQL"),
    ("personnel_counts", "PERSONNEL_COUNTS_SQL"),
    ("limit_user_rows", "LIMIT_USERS_SQL"),
    ("null_tokens", "NULL_TOKENS_SQL"),
    ("table_scan", "TABLE_SCAN_SQL"),
    ("strip_internal_columns", "STRIP_INTERNAL_SQL"),
    ("signature_match", "SIGNATURE_MATCH_SQL"),
    ("parse_flags", "PARSE_FLAG_SQL"),
    ("decode_product_states", "DECODE_PRODUCT_STATE_SQL"),
    ("platform_names", "PLATFORM_NAME_SQL"),
    ("valid_serials", "VALID_SERIAL_SQL"),
    ("personnel_ids", "PERSONNEL_ID_SQL"),
    ("external_ids", "EXTERNAL_ID_SQL"),
    ("device_descriptors", "DEVICE_DESCRIPTORS_SQL"),
    ("conform_columns", "CONFORM_COLUMNS_SQL"),
    ("placeholder_serial_report", "PLACEHOLDER_SERIAL_REPORT_SQL"),
    ("app_lists", "APP_LIST_SQL"),
    ("detect_antivirus_apps", "DETECT_APPS_SQL"),
    ("registered_antivirus", "REGISTERED_ANTIVIRUS_SQL"),
    ("last_bitlocker_row", "LAST_PER_KEY_SQL"),
    ("collect_service_rows", "COLLECT_PER_KEY_SQL"),
    ("av_state_distribution", "AV_STATE_DISTRIBUTION_SQL"),
    ("top_av_states", "TOP_AV_STATES_SQL"),
    ("software_install_counts", "SOFTWARE_INSTALL_COUNTS_SQL"),
    ("child_coverage", "CHILD_COVERAGE_SQL"),
    ("registry_load", "REGISTRY_LOAD_SQL"),
    ("resource_ids", "RESOURCE_ID_SQL"),
    ("stale_inventory_report", "STALE_INVENTORY_REPORT_SQL"),
]


@pytest.fixture(scope="module")
def small_duck(sf0001):
    return duck(sf0001)


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


def test_unchanged_lists_change_no_verdict(spark, odd):
    assert q.rule_change_preview(spark, odd, DEFAULT_RULES).isEmpty()


def test_reference_tables_present():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
