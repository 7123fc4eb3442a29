"""Hand-made inventories (made up for the tests) that pin down the job's rules."""

from __future__ import annotations

import pytest

from fleetcomply.plans import queries as q
from fleetcomply.plans.pipeline import RunOptions, build_plan
from fleetcomply.operators import gates
from fleetcomply.sources.registry import load_inventory
from fleetcomply.sources.tables import MissingTableError
from inventory import device, write_tables


def _user(rid, name, *, principal=None, machine=None, domain="CORP", ord_=None, first=None):
    return (rid, name, domain, first, principal, machine, ord_ if ord_ is not None else rid)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    users = [
        _user(1, "ann", principal="ann@corp.example", domain=None),
        _user(2, "bob", principal="bob@corp.example", machine="NW-BOB"),
        _user(3, "cy", principal="cy@corp.example"),
        _user(4, "dee", principal=None),
        _user(5, "eve", principal="eve@corp.example"),
        _user(6, "fay", principal="fay@corp.example"),
        _user(7, "gus", principal="gus@corp.example"),
        _user(8, "hal", principal="hal@corp.example"),
        _user(9, "ida", principal="ann", first="ann"),
        _user(10, "jo", principal="jo@corp.example"),
        _user(11, "  ", principal="x@corp.example"),
        # a raw " Ann " account brings device 101 into scope; only ann (null domain) matches it
        _user(12, " Ann ", principal="ann2@corp.example"),
    ]
    devices = [
        # ann: account match with null domain equal to empty; the LAB one does not match
        device(101, "NW-A1", " Ann ", "", ord_=1, serial="S-A1"),
        device(102, "NW-A2", "ann", "LAB", ord_=2, serial="S-A2"),
        # bob: machine name hit (the later of two NW-BOB rows) beats two account hits
        device(103, "NW-BOB", "bob", ord_=3, serial="S-B0"),
        device(104, "NW-BOB", "bob", ord_=4, serial="S-B1"),
        device(105, "GI-B2", "bob", ord_=5, serial="S-B2"),
        # cy: placeholder serial, empty directory id, id 0 -> externalId "0"
        device(0, "NW-C", "cy", ord_=6, serial=" N/A ", directory=""),
        # dee: no e-mail and no apps -> missing_personnelId only
        device(106, "NW-D", "dee", ord_=7, serial="S-D"),
        # eve: directory id "None" and no serial -> missing_externalId
        device(107, "NW-E", "eve", ord_=8, serial=None, directory="None"),
        # fay and gus share a serial, both valid -> both duplicate_externalId
        device(108, "NW-F", "fay", ord_=9, serial="CLONE"),
        device(109, "NW-G", "gus", ord_=10, serial="CLONE"),
        # hal shares a serial with ida's device; ida has no apps -> hal accepted
        device(110, "NW-H", "hal", ord_=11, serial="TWIN"),
        device(111, "NW-I", "ida", ord_=12, serial="TWIN", sense=" "),
        # jo: sensor present, policy flag set, server and virtual devices out of scope
        device(112, "NW-J", "jo", ord_=13, serial="S-J", sense="abc", policy=" yes "),
        device(113, "NW-J2", "jo", ord_=14, serial="S-J2", os_name="Windows Server 2022"),
        device(114, "NW-J3", "jo", ord_=15, serial="S-J3", virtual=True),
        device(115, "XNW-J4", "jo", ord_=16, serial="S-J4"),
    ]
    apps = [(r, "App", "1", 1000 + r) for r in (101, 102, 103, 104, 105, 0, 107, 108, 109, 110, 112)]
    software = apps + [
        (104, "B", None, 1), (104, "A", "1", 2), (104, "B", "Unknown", 3), (104, None, "2", 4),
        (104, "AVG Free", "", 5), (104, "1Password 8", "8", 6), (104, "AVG Free", "2", 7),
    ]
    children = {
        "installed_software": software,
        "windows_update": [(103, "4", 1), (104, "3", 2), (112, "4", 3), (101, " 4 ", 4), (101, "1", 0)],
        "antivirus_product": [(112, None, "262144", 1), (103, "Guard", "397568", 2)],
        "bitlocker": [(104, "D:", "1", "100", 1), (105, None, "1", "100.0", 2), (103, None, " 1", "100", 3)],
        "screensaver": [(104, "true", "false", "0", 1), (105, "t", "1", "never", 2)],
        "services": [(104, "MpsSvc", "Stopped", "fw", "Auto", 1), (104, "Windows Firewall", "Running", None,
                                                                  None, 2),
                     (105, "Spooler", "Running", None, None, 3), (103, "mpssvc", "Running ", None, None, 4)],
        "network_adapter": [(104, "02:00", 1), (104, "", 2), (105, "02:05", 3)],
    }
    return write_tables(spark, folder, users, devices, children=children)


def _by_ord(df, key="device_ord"):
    return {r[key]: r for r in df.collect()}


def test_matching_rules(spark, golden):
    pairs = q.fallback_matches(spark, golden).collect()
    got = sorted((p.user_ord, p.device_ord, p.matched_by) for p in pairs)
    assert (1, 1, "account") in got and (1, 2, "account") not in got
    bob = [g for g in got if g[0] == 2]
    assert bob == [(2, 4, "machine")]
    jo = sorted(g[1] for g in got if g[0] == 10)
    assert jo == [13]
    assert not [g for g in got if g[0] == 11]
    assert not [g for g in got if g[0] == 12]


def test_payload_rules(spark, golden):
    from fleetcomply.operators.signals import payload

    plan = build_plan(load_inventory(spark, golden), RunOptions(check_employment=False))
    rows = _by_ord(payload(plan.records, plan.has_services, keep=("d_ord",)), "d_ord")
    bob = rows[4]
    assert [(a.name, a.version) for a in bob.appList] == [
        ("B", "Unknown"), ("A", "1"), ("AVG Free", "Unknown"), ("1Password 8", "8"), ("AVG Free", "2"),
        ("App", "1")]
    assert bob.antivirusExplanation.antivirusApps == ["AVG Free"]
    assert bob.passwordManagerExplanation.passwordManagerApps == ["1Password 8"]
    assert (bob.autoUpdateEnabled, bob.autoUpdateExplanation) == (False, "Auto download, notify before install")
    assert bob.encryptionEnabled is True
    assert bob.encryptionExplanation.bootPartitionEncryptionDetails.partitionName == "D:"
    assert (bob.screenLockEnabled, bob.screenLockExplanation, bob.screenLockTime) == (
        False, "ScreenLock delay is 0 minutes", 0)
    assert (bob.firewallEnabled, bob.firewallExplanation) == (False, "Stopped")
    assert bob.macAddress is None
    assert [s.name for s in bob.windowsServices] == ["MpsSvc", "Windows Firewall"]
    assert bob.windowsServices[1].description == ""
    jo = rows[13]
    assert (jo.autoUpdateEnabled, jo.autoUpdateExplanation) == (False, "Windows Update disabled by policy")
    assert jo.antivirusEnabled and jo.antivirusExplanation.antivirusApps == [
        "Microsoft Defender for Endpoint"]
    assert (jo.firewallEnabled, jo.firewallExplanation) == (False, "Service not found")
    assert jo.encryptionEnabled is None and jo.encryptionExplanation is None
    assert jo.screenLockEnabled is None and jo.screenLockTime is None
    ann = rows[1]
    assert (ann.autoUpdateEnabled, ann.autoUpdateExplanation) == (True, "Auto download and install")
    assert ann.antivirusEnabled is False and ann.antivirusExplanation.antivirusApps == []
    cy = rows[6]
    assert cy.externalId == "0" and cy.serialNumber is None
    ida = rows[12]
    assert ida.personnelId is None and ida.antivirusEnabled is False


def test_gates_first_reason_only(spark, golden):
    plan = build_plan(load_inventory(spark, golden), RunOptions(check_employment=False))
    reasons = {r.alias: r.rejection_reason for r in plan.tagged().collect()}
    assert reasons["NW-D"] == "missing_personnelId"
    assert reasons["NW-E"] == "missing_externalId"
    assert reasons["NW-F"] == "duplicate_externalId" and reasons["NW-G"] == "duplicate_externalId"
    assert reasons["NW-I"] == "missing_personnelId"
    assert reasons["NW-H"] is None
    assert reasons["NW-C"] is None
    accepted = gates.accepted(plan.tagged()).collect()
    ids = [r.externalId for r in accepted]
    assert len(ids) == len(set(ids))


def test_absent_optional_table_gives_nulls(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [_user(1, "ann", principal="ann@corp.example")],
                          [device(101, "NW-A", "ann", ord_=1, serial="S")],
                          children={"installed_software": [(101, "App", "1", 1)]},
                          skip=("services", "bitlocker"))
    inventory = load_inventory(spark, folder)
    assert set(inventory.absent) == {"services", "bitlocker"}
    row = q.device_payload(spark, folder).first()
    assert row.firewallEnabled is None and row.firewallExplanation is None
    assert row.windowsServices == [] and row.encryptionEnabled is None


def test_missing_required_table_fails(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [_user(1, "ann")], [device(101, "NW-A", "ann", ord_=1)],
                          skip=("windows_update",))
    with pytest.raises(MissingTableError):
        load_inventory(spark, folder)
