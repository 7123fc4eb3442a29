"""Builds small inventory tables (made up for the tests) as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

USERS = ("ResourceID bigint, user_name0 string, windows_nt_domain0 string, "
         "User_Princiipal_Name0 string, user_principal_name0 string, Netbios_Name0 string, _ord bigint")
DEVICES = ("ResourceID bigint, ResourceType bigint, Netbios_Name0 string, user_name0 string, "
           "user_domain0 string, is_assigned_to_user0 boolean, is_virtual_machine0 boolean, "
           "decommissioned0 bigint, obsolete0 bigint, active0 bigint, "
           "Operating_System_Name_and0 string, SerialNumber string, AADDeviceID string, "
           "CPUType0 string, Build01 string, BuildExt string, sense_id string, "
           "disable_windows_update_access string, do_not_connect_to_wu_locations string, "
           "_ord bigint, __load_id bigint")
PERSONNEL = "email string, employment_status string, lookup_error boolean"
CHILDREN = {
    "windows_update": "RESOURCEID bigint, auoptions0 string, _ord bigint",
    "installed_software": "resource_id bigint, product_name_0 string, product_version_0 string, _ord bigint",
    "antivirus_product": "ResourceID bigint, display_name0 string, product_state0 string, _ord bigint",
    "firewall_product": "ResourceID bigint, display_name0 string, product_state0 string, _ord bigint",
    "bitlocker": "ResourceID bigint, DriveLetter string, ProtectionStatus string, "
                 "EncryptionPercentage string, _ord bigint",
    "screensaver": "ResourceID bigint, IsEnabled string, IsSecure string, WaitInterval string, _ord bigint",
    "services": "ResourceID bigint, Name string, Status string, Description string, StartType string, "
                "_ord bigint",
    "network_adapter": "ResourceID bigint, MACAddress0 string, _ord bigint",
}


def device(rid, name, user, domain="CORP", *, ord_, serial=None, directory=None, os_name="Windows 11",
           sense=None, policy=None, assigned=True, virtual=False):
    """One devices row with sensible defaults for an eligible Windows machine."""
    return (rid, 5, name, user, domain, assigned, virtual, 0, 0, 1, os_name, serial, directory,
            "x64", "10.0.1", None, sense, policy, None, ord_, 0)


def write_tables(spark: SparkSession, folder: str, users, devices, personnel=(), children=None,
                 skip: tuple[str, ...] = ()) -> str:
    spark.createDataFrame(list(users), USERS).write.parquet(f"{folder}/users.parquet")
    spark.createDataFrame(list(devices), DEVICES).write.parquet(f"{folder}/devices.parquet")
    spark.createDataFrame(list(personnel), PERSONNEL).write.parquet(f"{folder}/personnel.parquet")
    for name, ddl in CHILDREN.items():
        if name in skip:
            continue
        rows = list((children or {}).get(name, ()))
        spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    return folder
