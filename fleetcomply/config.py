"""Rule data of the compliance job, in one frozen place.

Every list here is a parameter of the job: a deployment can pass its own ``Rules`` to
any operator that takes ``rules=``. The defaults are the values the compliance
service and the device-management exports expect.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping


def _frozen(mapping: dict[str, str]) -> Mapping[str, str]:
    return MappingProxyType(dict(mapping))


@dataclass(frozen=True)
class Rules:
    # Product-name signatures of antivirus suites, matched as whole words.
    antivirus_signatures: tuple[str, ...] = (
        "crowdstrike", "defender", "norton", "mcafee", "symantec",
        "bitdefender", "kaspersky", "malwarebytes", "eset", "avast",
        "avg", "sophos", "trend micro", "cylance", "sentinel one",
        "sentinelone", "carbon black", "webroot",
    )
    # Product-name signatures of password managers, matched as whole words.
    password_manager_signatures: tuple[str, ...] = (
        "1password", "lastpass", "bitwarden", "dashlane", "keepass",
        "roboform", "keeper", "nordpass", "enpass",
    )
    # Windows Update auoptions0 codes and their meaning; anything else is "Unknown".
    update_options: Mapping[str, str] = field(default_factory=lambda: _frozen({
        "1": "Disabled",
        "2": "Notify before download",
        "3": "Auto download, notify before install",
        "4": "Auto download and install",
    }))
    update_enabled_option: str = "4"
    update_unknown_text: str = "Unknown"
    update_policy_text: str = "Windows Update disabled by policy"
    # Security-center product states known to mean enabled / disabled (a lookup, not a bit test).
    product_states_enabled: tuple[int, ...] = (266240, 397568, 397584)
    product_states_disabled: tuple[int, ...] = (262144, 262160, 393216, 393472)
    # BIOS serial placeholders that do not identify a machine (compared stripped, lower-cased).
    placeholder_serials: tuple[str, ...] = (
        "to be filled by o.e.m.", "system serial number", "default string",
        "none", "n/a", "na", "not specified", "not applicable", "invalid",
        "serial number", "chassis serial number", "0", "00000000",
        "1234567890", "unknown",
    )
    # Text flags read as true (after stripping and lower-casing).
    true_flags: tuple[str, ...] = ("true", "1", "t", "yes")
    # Machine-name prefixes of devices in scope.
    name_prefixes: tuple[str, ...] = ("NW", "GI")
    # Employment statuses that keep a user in the run.
    active_statuses: tuple[str, ...] = ("CURRENT_EMPLOYEE", "CURRENT_CONTRACTOR")
    # Exact cell texts that stand for a missing value in warehouse exports.
    null_tokens: tuple[str, ...] = ("null", "NULL", "Null")
    # Name reported when the endpoint sensor id is present.
    sensor_label: str = "Microsoft Defender for Endpoint"
    # Firewall service names (lower-case substrings) and the running status.
    firewall_service_markers: tuple[str, ...] = ("mpssvc", "windows firewall")
    firewall_running_status: str = "running"
    firewall_missing_text: str = "Service not found"
    default_partition: str = "C:"
    # Directory ids that count as missing in the upsert-key gate.
    missing_external_ids: tuple[str, ...] = ("", "None")


DEFAULT_RULES = Rules()

# Values the forced-pass test overlay writes into every payload.
TEST_OVERLAY_APPS = ("Test Mode",)
TEST_OVERLAY_UPDATE_TEXT = "Auto download and install"
TEST_OVERLAY_PERCENT = 100
TEST_OVERLAY_STATE = "ENCRYPTED"
TEST_OVERLAY_PARTITION = "C:"
TEST_OVERLAY_LOCK_TEXT = "ScreenLock delay is 15 minutes"
TEST_OVERLAY_LOCK_MINUTES = 15

# Rejection reasons of the four quality gates, in gate order.
REASON_MISSING_PERSONNEL = "missing_personnelId"
REASON_EMPTY_APPLIST = "empty_applist"
REASON_MISSING_EXTERNAL = "missing_externalId"
REASON_DUPLICATE_EXTERNAL = "duplicate_externalId"
GATE_REASONS = (
    REASON_MISSING_PERSONNEL,
    REASON_EMPTY_APPLIST,
    REASON_MISSING_EXTERNAL,
    REASON_DUPLICATE_EXTERNAL,
)
