"""Reference SQL for the named jobs, written for DuckDB over the raw tables.

Each constant states what one job returns, independently of the Spark code: tests run
it in DuckDB with every table registered as a view under its own name and compare the
rows with the job's result as multisets. The SQL reads raw cells, so it applies the
null tokens, stripping and integer rules itself.
"""

from __future__ import annotations

import re

from fleetcomply.config import DEFAULT_RULES as R

_TOKENS = "(" + ", ".join(f"'{t}'" for t in R.null_tokens) + ")"
# White space as Python's str.strip() sees it (RE2 has no Unicode \s).
_WS = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")


def nt(c: str) -> str:
    """A cell with the null tokens read as null."""
    return f"(CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END)"


def ne(c: str) -> str:
    return f"NULLIF({c}, '')"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def as_int(c: str) -> str:
    return f"(CASE WHEN regexp_matches({strip(c)}, '^[+-]?[0-9]+$') THEN TRY_CAST({strip(c)} AS BIGINT) END)"


def flag(c: str) -> str:
    truth = ", ".join(f"'{t}'" for t in R.true_flags)
    return f"coalesce(lower({strip(c)}) IN ({truth}), false)"


def _sig_re(signatures: tuple[str, ...]) -> str:
    alternation = "|".join(re.escape(s).replace("\\ ", " ") for s in signatures)
    return f"(^|[^\\pL\\pN_])({alternation})($|[^\\pL\\pN_])"


AV_RE = _sig_re(R.antivirus_signatures)
PM_RE = _sig_re(R.password_manager_signatures)
PLACEHOLDERS = "(" + ", ".join(f"'{p}'" for p in ("",) + R.placeholder_serials) + ")"


def platform(os_col: str) -> str:
    s = f"lower(coalesce({os_col}, ''))"
    return (f"(CASE WHEN contains({s}, 'windows') THEN 'WINDOWS' "
            f"WHEN contains({s}, 'mac') OR contains({s}, 'darwin') THEN 'MACOS' "
            f"WHEN contains({s}, 'linux') THEN 'LINUX' WHEN contains({s}, 'android') THEN 'ANDROID' "
            f"ELSE 'WINDOWS' END)")


def valid_serial(c: str) -> str:
    return f"(CASE WHEN lower({strip(c)}) NOT IN {PLACEHOLDERS} THEN {c} END)"


def state_enabled(c: str) -> str:
    on = ", ".join(str(v) for v in R.product_states_enabled)
    off = ", ".join(str(v) for v in R.product_states_disabled)
    return f"(CASE WHEN {as_int(c)} IN ({on}) THEN true WHEN {as_int(c)} IN ({off}) THEN false END)"


def state_label(c: str) -> str:
    e = state_enabled(c)
    return f"(CASE WHEN {e} THEN 'ENABLED' WHEN NOT {e} THEN 'DISABLED' ELSE 'UNKNOWN' END)"


def ordered_distinct(lst: str) -> str:
    return f"list_filter({lst}, lambda x, i: list_position({lst}, x) = i)"


# ----------------------------------------------------------------- shared CTEs

USERS_CTE = f"""u AS (
  SELECT _ord AS u_ord, ResourceID AS u_rid, {nt('user_name0')} AS u_name,
         {nt('windows_nt_domain0')} AS u_domain, {ne(nt('Netbios_Name0'))} AS u_machine,
         coalesce({ne(nt('User_Princiipal_Name0'))}, {ne(nt('user_principal_name0'))}) AS u_principal,
         lower(coalesce({ne(nt('User_Princiipal_Name0'))}, {ne(nt('user_principal_name0'))})) AS u_email,
         {nt('department0')} AS u_department
  FROM users)"""

PERSONNEL_CTE = """hr AS (
  SELECT u.*, p.email IS NOT NULL AS p_found, p.lookup_error AS p_error,
         p.employment_status AS p_status,
         CASE WHEN NOT contains(coalesce(u.u_email, ''), '@') THEN 'excluded'
              WHEN p.lookup_error THEN 'errored'
              WHEN p.email IS NOT NULL AND p.employment_status IN ('CURRENT_EMPLOYEE', 'CURRENT_CONTRACTOR')
                   THEN 'active'
              ELSE 'excluded' END AS employment
  FROM u LEFT JOIN personnel p ON contains(u.u_email, '@') AND p.email = u.u_email),
ua AS (SELECT * EXCLUDE (p_found, p_error, p_status, employment) FROM hr WHERE employment = 'active')"""

_ELIGIBLE = (f"coalesce(is_assigned_to_user0, true) AND NOT coalesce(is_virtual_machine0, false) "
             f"AND coalesce(decommissioned0, 0) = 0 AND coalesce(obsolete0, 0) = 0 "
             f"AND coalesce(active0, 1) <> 0 "
             f"AND NOT coalesce(contains({nt('Operating_System_Name_and0')}, 'Server'), false)")

_EXCLUSION = (f"CASE WHEN is_assigned_to_user0 = false THEN 'not_assigned' "
              f"WHEN is_virtual_machine0 = true THEN 'virtual' "
              f"WHEN decommissioned0 <> 0 THEN 'decommissioned' WHEN obsolete0 <> 0 THEN 'obsolete' "
              f"WHEN active0 = 0 THEN 'inactive' "
              f"WHEN contains({nt('Operating_System_Name_and0')}, 'Server') THEN 'server' END")

DEVICES_CTE = f"""d AS (
  SELECT _ord AS d_ord, ResourceID AS d_rid, {ne(nt('Netbios_Name0'))} AS d_machine,
         {nt('Netbios_Name0')} AS d_netbios, {ne(nt('user_name0'))} AS d_user,
         {nt('user_name0')} AS d_user_raw, {nt('user_domain0')} AS d_domain,
         {ne(nt('SerialNumber'))} AS d_serial, {ne(nt('AADDeviceID'))} AS d_directory,
         {nt('CPUType0')} AS d_model, {nt('Operating_System_Name_and0')} AS d_os,
         coalesce({ne(nt('Build01'))}, {ne(nt('BuildExt'))}) AS d_build, {nt('sense_id')} AS d_sense,
         ({flag(nt('disable_windows_update_access'))} OR {flag(nt('do_not_connect_to_wu_locations'))})
           AS d_policy_off,
         ({_ELIGIBLE}) AS d_eligible, {_EXCLUSION} AS d_exclusion
  FROM devices)"""


def _prefix(c: str) -> str:
    return "(" + " OR ".join(f"starts_with(upper({c}), '{p}')" for p in R.name_prefixes) + ")"


def scoped_cte(users: str, roster: bool = False) -> str:
    if roster:
        return f"""s0 AS (SELECT * FROM d WHERE d_netbios IN (SELECT u_machine FROM {users})),
s AS (SELECT * FROM s0 WHERE coalesce({_prefix('d_machine')}, false))"""
    return f"""s0 AS (SELECT * FROM d WHERE d_eligible AND d_user IN (SELECT u_name FROM {users} WHERE u_name <> '')),
s AS (SELECT * FROM s0 WHERE coalesce({_prefix('d_machine')}, false))"""


def _key(c: str) -> str:
    """Normalised account key: stripped, lower-cased, null read as empty."""
    return f"lower({strip(f'coalesce({c}, {chr(39)}{chr(39)})')})"


def pairs_cte(users: str) -> str:
    key = _key
    return f"""by_name AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY d_machine ORDER BY d_ord DESC) AS rn
    FROM s WHERE d_machine IS NOT NULL) WHERE rn = 1),
mp AS (SELECT x.*, b.*, 'machine' AS matched_by FROM {users} x JOIN by_name b ON x.u_machine = b.d_machine),
rest AS (SELECT x.* FROM {users} x WHERE x.u_machine IS NULL OR x.u_machine NOT IN (SELECT d_machine FROM by_name)),
ap AS (SELECT x.*, y.*, 'account' AS matched_by FROM rest x JOIN s y
       ON {key('x.u_name')} = {key('y.d_user')} AND {key('x.u_domain')} = {key('y.d_domain')}
       WHERE {key('x.u_name')} <> ''),
pairs AS (SELECT * FROM mp UNION ALL BY NAME SELECT * FROM ap)"""


CHILDREN_CTE = f"""wu AS (
  SELECT RESOURCEID AS rid, arg_max_null({nt('auoptions0')}, _ord) AS auoptions0
  FROM windows_update WHERE RESOURCEID IS NOT NULL GROUP BY 1),
bl AS (
  SELECT ResourceID AS rid,
         arg_max_null({{'ps': {nt('ProtectionStatus')}, 'ep': {nt('EncryptionPercentage')},
                       'dl': {nt('DriveLetter')}}}, _ord) AS bl
  FROM bitlocker WHERE ResourceID IS NOT NULL GROUP BY 1),
ss AS (
  SELECT ResourceID AS rid,
         arg_max_null({{'en': {nt('IsEnabled')}, 'se': {nt('IsSecure')}, 'wi': {nt('WaitInterval')}}}, _ord) AS ss
  FROM screensaver WHERE ResourceID IS NOT NULL GROUP BY 1),
na AS (
  SELECT ResourceID AS rid, {ne(f"arg_max_null({nt('MACAddress0')}, _ord)")} AS mac
  FROM network_adapter WHERE ResourceID IS NOT NULL GROUP BY 1),
sw_items AS (
  SELECT resource_id AS rid, {nt('product_name_0')} AS name,
         coalesce({ne(nt('product_version_0'))}, 'Unknown') AS version, min(_ord) AS first
  FROM installed_software
  WHERE resource_id IS NOT NULL AND {ne(nt('product_name_0'))} IS NOT NULL GROUP BY ALL),
sw AS (
  SELECT rid, list({{'name': name, 'version': version, 'description': name}} ORDER BY first) AS app_list
  FROM sw_items GROUP BY rid),
sw_rows AS (SELECT resource_id AS rid, count(*) AS software_rows FROM installed_software
            WHERE resource_id IS NOT NULL GROUP BY 1),
av_sw AS (
  SELECT rid, list(name ORDER BY f) AS av_names FROM (
    SELECT rid, name, min(first) AS f FROM sw_items WHERE regexp_matches(lower(name), '{AV_RE}')
    GROUP BY ALL) GROUP BY rid),
pm_sw AS (
  SELECT rid, list(name ORDER BY f) AS pm_names FROM (
    SELECT rid, name, min(first) AS f FROM sw_items WHERE regexp_matches(lower(name), '{PM_RE}')
    GROUP BY ALL) GROUP BY rid),
avr_rows AS (SELECT ResourceID AS rid, count(*) AS av_rows FROM antivirus_product
             WHERE ResourceID IS NOT NULL GROUP BY 1),
avr_names AS (
  SELECT rid, list(name ORDER BY f) AS av_reg_names FROM (
    SELECT ResourceID AS rid, {nt('display_name0')} AS name, min(_ord) AS f FROM antivirus_product
    WHERE ResourceID IS NOT NULL AND {ne(nt('display_name0'))} IS NOT NULL GROUP BY ALL) GROUP BY rid),
fwr_rows AS (SELECT ResourceID AS rid, count(*) AS fw_rows FROM firewall_product
             WHERE ResourceID IS NOT NULL GROUP BY 1),
svc AS (
  SELECT ResourceID AS rid,
         list({{'description': coalesce({ne(nt('Description'))}, ''), 'name': coalesce({ne(nt('Name'))}, ''),
                'startType': coalesce({ne(nt('StartType'))}, ''), 'status': coalesce({ne(nt('Status'))}, '')}}
              ORDER BY _ord) AS services,
         arg_min(coalesce({ne(nt('Status'))}, ''), _ord) FILTER (
           WHERE contains(lower(coalesce({nt('Name')}, '')), 'mpssvc')
              OR contains(lower(coalesce({nt('Name')}, '')), 'windows firewall')) AS fw_status,
         count(*) AS service_rows
  FROM services WHERE ResourceID IS NOT NULL GROUP BY 1)"""

RECORDS_CTE = """r AS (
  SELECT p.*, wu.rid IS NOT NULL AS has_wu, wu.auoptions0, bl.bl, ss.ss, na.rid IS NOT NULL AS has_na,
         na.mac, sw.app_list, coalesce(sw_rows.software_rows, 0) AS software_rows, av_sw.av_names,
         pm_sw.pm_names, coalesce(avr_rows.av_rows, 0) AS av_rows, avr_names.av_reg_names,
         coalesce(fwr_rows.fw_rows, 0) AS fw_rows, svc.rid IS NOT NULL AS has_svc, svc.services,
         svc.fw_status, coalesce(svc.service_rows, 0) AS service_rows
  FROM pairs p
  LEFT JOIN wu ON wu.rid = p.d_rid LEFT JOIN bl ON bl.rid = p.d_rid LEFT JOIN ss ON ss.rid = p.d_rid
  LEFT JOIN na ON na.rid = p.d_rid LEFT JOIN sw ON sw.rid = p.d_rid
  LEFT JOIN sw_rows ON sw_rows.rid = p.d_rid LEFT JOIN av_sw ON av_sw.rid = p.d_rid
  LEFT JOIN pm_sw ON pm_sw.rid = p.d_rid LEFT JOIN avr_rows ON avr_rows.rid = p.d_rid
  LEFT JOIN avr_names ON avr_names.rid = p.d_rid LEFT JOIN fwr_rows ON fwr_rows.rid = p.d_rid
  LEFT JOIN svc ON svc.rid = p.d_rid)"""

_OPTION = strip("coalesce(auoptions0, '')")
_UPDATE_TEXT = ("CASE " + " ".join(f"WHEN {_OPTION} = '{k}' THEN '{v.replace(chr(39), chr(39) * 2)}'"
                                   for k, v in R.update_options.items())
                + f" ELSE '{R.update_unknown_text}' END")
_SENSOR = f"{strip('coalesce(d_sense, ' + chr(39) + chr(39) + ')')} <> ''"
_AV_APPS = ordered_distinct(
    f"(coalesce(av_names, []::VARCHAR[]) || (CASE WHEN {_SENSOR} THEN ['{R.sensor_label}'] "
    f"ELSE []::VARCHAR[] END) || coalesce(av_reg_names, []::VARCHAR[]))")
_PCT = as_int("bl.ep")
_ENC = f"(CASE WHEN bl IS NOT NULL THEN {strip(chr(39) + chr(39) + ' || coalesce(bl.ps, ' + chr(39) + chr(39) + ')')} = '1' AND coalesce({_PCT} = 100, false) END)"
_WAIT = as_int("ss.wi")
_LOCK = f"(CASE WHEN ss IS NOT NULL THEN {flag('ss.en')} AND {flag('ss.se')} END)"
_SERIAL_OK = valid_serial("d_serial")

PAYLOAD_SELECT = f"""
  CASE WHEN contains(u_principal, '@') THEN 'email:' || u_principal END AS personnelId,
  {_SERIAL_OK} AS serialNumber,
  d_machine AS alias,
  coalesce({_SERIAL_OK}, d_directory, CAST(d_rid AS VARCHAR)) AS externalId,
  d_model AS model,
  mac AS macAddress,
  {platform('d_os')} AS platformName,
  coalesce(d_build, 'Unknown') AS platformVersion,
  (len(coalesce(av_names, [])) > 0 OR {_SENSOR} OR av_rows > 0) AS antivirusEnabled,
  {{'antivirusApps': {_AV_APPS}}} AS antivirusExplanation,
  coalesce(app_list, []) AS appList,
  []::VARCHAR[] AS browserExtensions,
  (CASE WHEN d_policy_off THEN false ELSE {_OPTION} = '{R.update_enabled_option}' END) AS autoUpdateEnabled,
  (CASE WHEN d_policy_off THEN '{R.update_policy_text}' ELSE {_UPDATE_TEXT} END) AS autoUpdateExplanation,
  (CASE WHEN fw_status IS NULL THEN false ELSE lower(fw_status) = 'running' END) AS firewallEnabled,
  coalesce(fw_status, '{R.firewall_missing_text}') AS firewallExplanation,
  {_ENC} AS encryptionEnabled,
  (CASE WHEN bl IS NOT NULL THEN {{'bootPartitionEncryptionDetails': {{
      'partitionFileVault2Percent': {_PCT},
      'partitionFileVault2State': CASE WHEN {_ENC} THEN 'ENCRYPTED' ELSE 'DECRYPTED' END,
      'partitionName': coalesce({ne('bl.dl')}, 'C:')}}}} END) AS encryptionExplanation,
  {_LOCK} AS screenLockEnabled,
  (CASE WHEN ss IS NULL THEN NULL WHEN {_WAIT} IS NOT NULL
        THEN 'ScreenLock delay is ' || CAST({_WAIT} AS VARCHAR) || ' minutes'
        WHEN {_LOCK} THEN 'Enabled' ELSE 'Disabled' END) AS screenLockExplanation,
  {_WAIT} AS screenLockTime,
  len(coalesce(pm_names, [])) > 0 AS passwordManagerEnabled,
  {{'passwordManagerApps': coalesce(pm_names, []::VARCHAR[])}} AS passwordManagerExplanation,
  coalesce(services, []) AS windowsServices"""

PAYLOAD_COLUMNS = ("personnelId, serialNumber, alias, externalId, model, macAddress, platformName, "
                   "platformVersion, antivirusEnabled, antivirusExplanation, appList, "
                   "browserExtensions, autoUpdateEnabled, autoUpdateExplanation, firewallEnabled, "
                   "firewallExplanation, encryptionEnabled, encryptionExplanation, screenLockEnabled, "
                   "screenLockExplanation, screenLockTime, passwordManagerEnabled, "
                   "passwordManagerExplanation, windowsServices")

GATES_CTE = f"""pl AS (SELECT {PAYLOAD_SELECT}, u_ord, d_ord, u_department FROM r),
pre AS (
  SELECT *, CASE WHEN personnelId IS NULL OR {strip('personnelId')} = '' THEN 'missing_personnelId'
                 WHEN len(appList) = 0 THEN 'empty_applist'
                 WHEN externalId IS NULL OR externalId IN ('', 'None') THEN 'missing_externalId'
            END AS pre
  FROM pl),
dup AS (SELECT externalId, count(*) AS records FROM pre WHERE pre IS NULL GROUP BY 1 HAVING count(*) > 1),
tagged AS (
  SELECT * EXCLUDE (pre),
         coalesce(pre, CASE WHEN externalId IN (SELECT externalId FROM dup) THEN 'duplicate_externalId' END)
           AS rejection_reason
  FROM pre)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def run_ctes(active: bool = False, roster: bool = False) -> str:
    """CTEs up to ``tagged`` for a run (table or roster mode, with or without the check)."""
    ctes = [USERS_CTE]
    users = "u"
    if roster:
        ctes.append("ur AS (SELECT * FROM u WHERE u_machine IS NOT NULL)")
        users = "ur"
    if active:
        ctes.append(PERSONNEL_CTE.replace("FROM u LEFT JOIN", f"FROM {users} u LEFT JOIN"))
        users = "ua"
    ctes += [DEVICES_CTE, scoped_cte(users, roster), pairs_cte(users), CHILDREN_CTE, RECORDS_CTE,
             GATES_CTE]
    return _with(*ctes)


TABLE_MODE = run_ctes()

# ----------------------------------------------------------------- whole runs

COMPLIANCE_SYNC_SQL = run_ctes(active=True) + \
    f"SELECT {PAYLOAD_COLUMNS} FROM tagged WHERE rejection_reason IS NULL"
COMPLIANCE_SYNC_ROSTER_SQL = run_ctes(active=True, roster=True) + \
    f"SELECT {PAYLOAD_COLUMNS} FROM tagged WHERE rejection_reason IS NULL"
COMPLIANCE_DRY_RUN_SQL = run_ctes(active=True) + \
    f"SELECT {PAYLOAD_COLUMNS}, rejection_reason FROM tagged"
JSON_EXPORT_SQL = run_ctes(active=True) + f"SELECT {PAYLOAD_COLUMNS} FROM tagged"

# ----------------------------------------------------------------- payloads and gates

DEVICE_PAYLOAD_SQL = TABLE_MODE + f"SELECT {PAYLOAD_COLUMNS} FROM pl"
ACCEPTED_RECORDS_SQL = TABLE_MODE + f"SELECT {PAYLOAD_COLUMNS} FROM tagged WHERE rejection_reason IS NULL"
REJECTED_RECORDS_SQL = TABLE_MODE + \
    f"SELECT {PAYLOAD_COLUMNS}, rejection_reason FROM tagged WHERE rejection_reason IS NOT NULL"


def gate_sql(reason: str) -> str:
    return TABLE_MODE + (f"SELECT {PAYLOAD_COLUMNS}, rejection_reason FROM tagged "
                         f"WHERE rejection_reason = '{reason}'")


GATE_PERSONNEL_ID_SQL = gate_sql("missing_personnelId")
GATE_APP_LIST_SQL = gate_sql("empty_applist")
GATE_EXTERNAL_ID_SQL = gate_sql("missing_externalId")
GATE_DUPLICATE_ID_SQL = gate_sql("duplicate_externalId")
DUPLICATE_IDS_SQL = TABLE_MODE + "SELECT externalId, records FROM dup"

_PAIR = "u_ord AS user_ord, d_ord AS device_ord"

ANTIVIRUS_SIGNAL_SQL = TABLE_MODE + (
    f"SELECT {_PAIR}, antivirusEnabled, antivirusExplanation.antivirusApps AS antivirusApps FROM pl")
ANTIVIRUS_NAMES_SQL = TABLE_MODE + (
    f"SELECT {_PAIR}, antivirusExplanation.antivirusApps AS antivirus_apps FROM pl")
PASSWORD_MANAGER_SIGNAL_SQL = TABLE_MODE + (
    f"SELECT {_PAIR}, passwordManagerEnabled, "
    f"passwordManagerExplanation.passwordManagerApps AS passwordManagerApps FROM pl")
AUTO_UPDATE_SIGNAL_SQL = TABLE_MODE + (
    f"SELECT {_PAIR}, autoUpdateEnabled, autoUpdateExplanation FROM pl")
ENCRYPTION_SIGNAL_SQL = TABLE_MODE + (
    f"SELECT {_PAIR}, encryptionEnabled, "
    f"encryptionExplanation.bootPartitionEncryptionDetails.partitionFileVault2Percent AS percent, "
    f"encryptionExplanation.bootPartitionEncryptionDetails.partitionFileVault2State AS state, "
    f"encryptionExplanation.bootPartitionEncryptionDetails.partitionName AS partition FROM pl")
SCREEN_LOCK_SIGNAL_SQL = TABLE_MODE + (
    f"SELECT {_PAIR}, screenLockEnabled, screenLockExplanation, screenLockTime FROM pl")
FIREWALL_SIGNAL_SQL = TABLE_MODE + (
    f"SELECT {_PAIR}, firewallEnabled, firewallExplanation FROM pl")
SERVICE_LIST_SQL = TABLE_MODE + f"SELECT {_PAIR}, windowsServices FROM pl"
MAC_ADDRESS_SQL = TABLE_MODE + f"SELECT {_PAIR}, macAddress FROM pl"
MINIMUM_COMPLIANCE_SLICE_SQL = TABLE_MODE + (
    f"SELECT personnelId, externalId, (len(coalesce(av_names, [])) > 0 OR {_SENSOR}) AS antivirusEnabled, "
    f"passwordManagerEnabled, autoUpdateEnabled FROM (SELECT {PAYLOAD_SELECT}, av_names, d_sense FROM r)")
DEVICE_FEATURES_SQL = TABLE_MODE + (
    f"SELECT u_ord AS user_ord, d_ord AS device_ord, d_rid AS resource_id, "
    f"antivirusEnabled AS antivirus_enabled, antivirusExplanation.antivirusApps AS antivirus_apps, "
    f"passwordManagerEnabled AS pm_enabled, passwordManagerExplanation.passwordManagerApps AS pm_apps, "
    f"autoUpdateEnabled AS au_enabled, autoUpdateExplanation AS au_explanation, appList AS app_list, "
    f"firewallEnabled AS fw_enabled, firewallExplanation AS fw_explanation, "
    f"encryptionEnabled AS enc_enabled, screenLockEnabled AS sl_enabled, "
    f"screenLockExplanation AS sl_explanation, screenLockTime AS sl_time, "
    f"windowsServices AS windows_services, macAddress AS mac_address "
    f"FROM (SELECT {PAYLOAD_SELECT}, u_ord, d_ord, d_rid FROM r)")

# ----------------------------------------------------------------- matching and records

MATCH_WITH_FALLBACK_SQL = TABLE_MODE + \
    "SELECT u_ord AS user_ord, d_ord AS device_ord, d_rid AS resource_id, matched_by FROM pairs"
MATCH_BY_MACHINE_SQL = TABLE_MODE + \
    "SELECT u_ord AS user_ord, d_ord AS device_ord, d_rid AS resource_id FROM mp"
MATCH_BY_ACCOUNT_SQL = _with(USERS_CTE, DEVICES_CTE, scoped_cte("u"), pairs_cte("u").replace(
    "JOIN s y", "JOIN s y").replace("FROM rest x JOIN", "FROM u x JOIN")) + \
    "SELECT u_ord AS user_ord, d_ord AS device_ord, d_rid AS resource_id FROM ap"
MERGED_RECORDS_SQL = TABLE_MODE + (
    "SELECT u_ord AS user_ord, d_ord AS device_ord, d_rid AS resource_id, matched_by, "
    "has_wu AS has_windows_update, bl IS NOT NULL AS has_bitlocker, ss IS NOT NULL AS has_screensaver, "
    "has_na AS has_network_adapter, software_rows, service_rows, av_rows AS antivirus_rows, "
    "fw_rows AS firewall_rows FROM r")
UNMATCHED_DEVICES_SQL = TABLE_MODE + """
SELECT DISTINCT d_ord AS device_ord, d_netbios AS Netbios_Name0, 'no_user' AS reason
FROM s WHERE d_ord NOT IN (SELECT d_ord FROM pairs)
UNION ALL
SELECT DISTINCT d_ord, d_netbios, 'no_id' FROM s WHERE d_ord IN (SELECT d_ord FROM pairs) AND d_rid IS NULL"""
USERS_WITHOUT_DEVICES_SQL = TABLE_MODE + f"""
SELECT u_ord AS user_ord, u_name AS user_name0,
       CASE WHEN {strip("coalesce(u_name, '')")} = '' THEN 'blank_account' ELSE 'no_match' END AS reason
FROM u WHERE u_ord NOT IN (SELECT u_ord FROM pairs)"""
ATTACH_SINGLE_SQL = _with(USERS_CTE, DEVICES_CTE, scoped_cte("u"), pairs_cte("u")) + f"""
, wu1 AS (SELECT RESOURCEID AS rid, arg_max_null({nt('auoptions0')}, _ord) AS auoptions0
          FROM windows_update WHERE RESOURCEID IS NOT NULL GROUP BY 1),
bl1 AS (SELECT ResourceID AS rid, arg_max_null({{'a': {nt('ProtectionStatus')}, 'b': {nt('EncryptionPercentage')},
        'c': {nt('DriveLetter')}}}, _ord) AS x FROM bitlocker WHERE ResourceID IS NOT NULL GROUP BY 1),
ss1 AS (SELECT ResourceID AS rid, arg_max_null({{'a': {nt('IsEnabled')}, 'b': {nt('IsSecure')},
        'c': {nt('WaitInterval')}}}, _ord) AS x FROM screensaver WHERE ResourceID IS NOT NULL GROUP BY 1),
na1 AS (SELECT ResourceID AS rid, arg_max_null({nt('MACAddress0')}, _ord) AS mac
        FROM network_adapter WHERE ResourceID IS NOT NULL GROUP BY 1)
SELECT p.u_ord AS user_ord, p.d_ord AS device_ord, p.d_rid AS resource_id, wu1.auoptions0,
       bl1.x.a AS ProtectionStatus, bl1.x.b AS EncryptionPercentage, bl1.x.c AS DriveLetter,
       ss1.x.a AS IsEnabled, ss1.x.b AS IsSecure, ss1.x.c AS WaitInterval, na1.mac AS MACAddress0
FROM pairs p LEFT JOIN wu1 ON wu1.rid = p.d_rid LEFT JOIN bl1 ON bl1.rid = p.d_rid
LEFT JOIN ss1 ON ss1.rid = p.d_rid LEFT JOIN na1 ON na1.rid = p.d_rid"""


def _names_list(table: str, id_col: str, value: str, alias: str) -> str:
    return (f"{alias}_l AS (SELECT {id_col} AS rid, list({nt(value)} ORDER BY _ord) AS {alias} "
            f"FROM {table} WHERE {id_col} IS NOT NULL GROUP BY 1)")


ATTACH_MANY_SQL = _with(USERS_CTE, DEVICES_CTE, scoped_cte("u"), pairs_cte("u"),
                        _names_list("installed_software", "resource_id", "product_name_0", "software"),
                        _names_list("services", "ResourceID", "Name", "services"),
                        _names_list("antivirus_product", "ResourceID", "display_name0", "antivirus"),
                        _names_list("firewall_product", "ResourceID", "display_name0", "firewall")) + """
SELECT p.u_ord AS user_ord, p.d_ord AS device_ord, p.d_rid AS resource_id,
       coalesce(software, []::VARCHAR[]) AS software, coalesce(services, []::VARCHAR[]) AS services,
       coalesce(antivirus, []::VARCHAR[]) AS antivirus, coalesce(firewall, []::VARCHAR[]) AS firewall
FROM pairs p LEFT JOIN software_l ON software_l.rid = p.d_rid
LEFT JOIN services_l ON services_l.rid = p.d_rid LEFT JOIN antivirus_l ON antivirus_l.rid = p.d_rid
LEFT JOIN firewall_l ON firewall_l.rid = p.d_rid"""

# ----------------------------------------------------------------- scope and users

SCOPE_BY_USER_SQL = _with(USERS_CTE, DEVICES_CTE, scoped_cte("u")) + \
    "SELECT d_ord AS _ord, d_rid AS ResourceID, d_user_raw AS user_name0 FROM s0"
SCOPE_BY_MACHINE_SQL = _with(USERS_CTE, DEVICES_CTE, scoped_cte("u", roster=True)) + \
    "SELECT d_ord AS _ord, d_rid AS ResourceID, d_netbios AS Netbios_Name0 FROM s0"
SCOPE_BY_ID_SQL = _with(USERS_CTE, DEVICES_CTE, scoped_cte("u")) + f"""
SELECT resource_id, {nt('product_name_0')} AS product_name_0, {nt('product_version_0')} AS product_version_0,
       {nt('publisher_0')} AS publisher_0, {nt('install_date_0')} AS install_date_0, timestamp0, _ord
FROM installed_software WHERE resource_id IN (SELECT d_rid FROM s WHERE d_rid IS NOT NULL)"""
ELIGIBLE_DEVICES_SQL = _with(DEVICES_CTE) + "SELECT d_ord AS _ord, d_rid AS ResourceID FROM d WHERE d_eligible"
NAME_PREFIX_FILTER_SQL = _with(DEVICES_CTE) + (
    f"SELECT d_ord AS _ord, d_rid AS ResourceID, d_netbios AS Netbios_Name0 FROM d "
    f"WHERE coalesce({_prefix('d_machine')}, false)")
ELIGIBLE_DEVICE_EXCLUSIONS_SQL = _with(DEVICES_CTE) + \
    "SELECT d_exclusion AS reason, count(*) AS devices FROM d WHERE d_exclusion IS NOT NULL GROUP BY 1"
ACTIVE_USERS_SQL = _with(USERS_CTE, PERSONNEL_CTE) + \
    "SELECT u_ord AS _ord, u_rid AS ResourceID, u_email AS email, p_status AS employment_status " \
    "FROM hr WHERE employment = 'active'"
STATUS_LOOKUP_SQL = _with(USERS_CTE) + """
SELECT e.email, CASE WHEN p.email IS NULL THEN 'not_found' WHEN p.lookup_error THEN 'error' ELSE 'found' END AS outcome,
       CASE WHEN p.email IS NOT NULL AND NOT p.lookup_error THEN p.employment_status END AS employment_status
FROM (SELECT DISTINCT u_email AS email FROM u WHERE contains(u_email, '@')) e
LEFT JOIN personnel p ON p.email = e.email"""
PERSONNEL_COUNTS_SQL = _with(USERS_CTE, PERSONNEL_CTE) + """
SELECT count(*) FILTER (WHERE employment = 'active') AS active,
       count(*) FILTER (WHERE employment = 'excluded') AS excluded,
       count(*) FILTER (WHERE employment = 'errored') AS errored FROM hr"""
NULL_TOKENS_SQL = """
SELECT ResourceID, {n0} AS user_name0, {n1} AS windows_nt_domain0, {n2} AS full_user_name0,
       {n3} AS User_Princiipal_Name0, {n4} AS user_principal_name0, {n5} AS Netbios_Name0,
       {n6} AS department0, _ord
FROM users""".format(
    n0=nt("user_name0"), n1=nt("windows_nt_domain0"), n2=nt("full_user_name0"),
    n3=nt("User_Princiipal_Name0"), n4=nt("user_principal_name0"), n5=nt("Netbios_Name0"),
    n6=nt("department0"))
LIMIT_USERS_SQL = NULL_TOKENS_SQL + " ORDER BY _ord LIMIT 1000"
TABLE_SCAN_SQL = """
SELECT ResourceID, ResourceType, {c} FROM devices""".format(c=", ".join(
    f"{nt(c)} AS {c}" if c not in ("is_assigned_to_user0", "is_virtual_machine0", "decommissioned0",
                                   "obsolete0", "active0", "Last_Logon_Timestamp0", "_ord") else c
    for c in ("Netbios_Name0", "user_name0", "user_domain0", "is_assigned_to_user0",
              "is_virtual_machine0", "decommissioned0", "obsolete0", "active0",
              "Operating_System_Name_and0", "SerialNumber", "AADDeviceID", "CPUType0", "Build01",
              "BuildExt", "sense_id", "disable_windows_update_access",
              "do_not_connect_to_wu_locations", "Last_Logon_Timestamp0", "_ord")))
STRIP_INTERNAL_SQL = "SELECT * EXCLUDE (__load_id) FROM devices"

# ----------------------------------------------------------------- rules over values

SIGNATURE_MATCH_SQL = f"""
SELECT product_name_0, regexp_matches(lower(product_name_0), '{AV_RE}') AS antivirus,
       regexp_matches(lower(product_name_0), '{PM_RE}') AS password_manager
FROM (SELECT DISTINCT {nt('product_name_0')} AS product_name_0 FROM installed_software)
WHERE product_name_0 IS NOT NULL"""
PARSE_FLAG_SQL = f"""
SELECT value, {flag('value')} AS flag FROM (
  SELECT {nt('disable_windows_update_access')} AS value FROM devices
  UNION SELECT {nt('do_not_connect_to_wu_locations')} FROM devices)"""
DECODE_PRODUCT_STATE_SQL = f"""
SELECT product_state0, {state_enabled('product_state0')} AS enabled, {state_label('product_state0')} AS label
FROM (SELECT DISTINCT {nt('product_state0')} AS product_state0 FROM antivirus_product)"""
PLATFORM_NAME_SQL = f"""
SELECT os_name, {platform('os_name')} AS platform
FROM (SELECT DISTINCT {nt('Operating_System_Name_and0')} AS os_name FROM devices)"""
VALID_SERIAL_SQL = _with(DEVICES_CTE) + \
    f"SELECT serial, {valid_serial('serial')} AS valid_serial FROM (SELECT DISTINCT d_serial AS serial FROM d)"
PERSONNEL_ID_SQL = _with(USERS_CTE) + \
    "SELECT u_ord AS user_ord, CASE WHEN contains(u_principal, '@') THEN 'email:' || u_principal END " \
    "AS personnelId FROM u"
EXTERNAL_ID_SQL = _with(DEVICES_CTE) + \
    f"SELECT d_ord AS device_ord, coalesce({_SERIAL_OK}, d_directory, CAST(d_rid AS VARCHAR)) AS externalId FROM d"
DEVICE_DESCRIPTORS_SQL = _with(DEVICES_CTE) + \
    "SELECT d_ord AS device_ord, d_machine AS alias, d_model AS model, " \
    "coalesce(d_build, 'Unknown') AS platformVersion FROM d"
CONFORM_COLUMNS_SQL = _with(DEVICES_CTE) + \
    "SELECT d_ord AS _ord, d_machine AS machine_name, d_user AS user_name, " \
    f"{ne('d_domain')} AS user_domain, d_serial AS serial, d_directory AS directory_id FROM d"
PLACEHOLDER_SERIAL_REPORT_SQL = _with(DEVICES_CTE) + f"""
SELECT lower({strip('d_serial')}) AS placeholder, count(*) AS devices FROM d
WHERE d_serial IS NOT NULL AND {_SERIAL_OK} IS NULL GROUP BY 1"""

# ----------------------------------------------------------------- per-device aggregates

APP_LIST_SQL = f"""
WITH sw_items AS (
  SELECT resource_id AS rid, {nt('product_name_0')} AS name,
         coalesce({ne(nt('product_version_0'))}, 'Unknown') AS version, min(_ord) AS first
  FROM installed_software
  WHERE resource_id IS NOT NULL AND {ne(nt('product_name_0'))} IS NOT NULL GROUP BY ALL),
ids AS (SELECT DISTINCT resource_id AS rid FROM installed_software WHERE resource_id IS NOT NULL)
SELECT ids.rid AS resource_id,
       coalesce(list({{'name': name, 'version': version, 'description': name}} ORDER BY first)
                FILTER (WHERE name IS NOT NULL), []) AS apps
FROM ids LEFT JOIN sw_items USING (rid) GROUP BY ids.rid"""
DETECT_APPS_SQL = f"""
WITH m AS (
  SELECT resource_id AS rid, {nt('product_name_0')} AS name, min(_ord) AS f FROM installed_software
  WHERE resource_id IS NOT NULL AND {ne(nt('product_name_0'))} IS NOT NULL
    AND regexp_matches(lower({nt('product_name_0')}), '{AV_RE}') GROUP BY ALL),
ids AS (SELECT DISTINCT resource_id AS rid FROM installed_software WHERE resource_id IS NOT NULL)
SELECT ids.rid AS resource_id, count(m.name) > 0 AS found,
       coalesce(list(m.name ORDER BY m.f) FILTER (WHERE m.name IS NOT NULL), []) AS names
FROM ids LEFT JOIN m USING (rid) GROUP BY ids.rid"""
REGISTERED_ANTIVIRUS_SQL = f"""
WITH m AS (
  SELECT ResourceID AS rid, {nt('display_name0')} AS name, min(_ord) AS f FROM antivirus_product
  WHERE ResourceID IS NOT NULL AND {ne(nt('display_name0'))} IS NOT NULL GROUP BY ALL),
ids AS (SELECT DISTINCT ResourceID AS rid FROM antivirus_product WHERE ResourceID IS NOT NULL)
SELECT ids.rid AS ResourceID, true AS present,
       coalesce(list(m.name ORDER BY m.f) FILTER (WHERE m.name IS NOT NULL), []) AS names
FROM ids LEFT JOIN m USING (rid) GROUP BY ids.rid"""
LAST_PER_KEY_SQL = f"""
SELECT ResourceID, x.DriveLetter, x.ProtectionStatus, x.EncryptionPercentage, x.timestamp0, x._ord FROM (
  SELECT ResourceID, arg_max_null({{'DriveLetter': {nt('DriveLetter')}, 'ProtectionStatus': {nt('ProtectionStatus')},
         'EncryptionPercentage': {nt('EncryptionPercentage')}, 'timestamp0': timestamp0, '_ord': _ord}}, _ord) AS x
  FROM bitlocker WHERE ResourceID IS NOT NULL GROUP BY 1)"""
COLLECT_PER_KEY_SQL = f"""
SELECT ResourceID, list({{'Name': {nt('Name')}, 'Status': {nt('Status')}, 'Description': {nt('Description')},
                         'StartType': {nt('StartType')}}} ORDER BY _ord) AS rows
FROM services WHERE ResourceID IS NOT NULL GROUP BY 1"""
AV_STATE_DISTRIBUTION_SQL = _with(USERS_CTE, DEVICES_CTE, scoped_cte("u")) + f"""
, dist AS (
  SELECT coalesce({ne(nt('display_name0'))}, '(no name)') AS display_name, {nt('product_state0')} AS product_state,
         count(*) AS rows
  FROM antivirus_product WHERE ResourceID IN (SELECT d_rid FROM s WHERE d_rid IS NOT NULL) GROUP BY ALL)
SELECT display_name, product_state, rows, {state_label('product_state')} AS decode FROM dist"""
TOP_AV_STATES_SQL = AV_STATE_DISTRIBUTION_SQL.replace(
    "SELECT display_name, product_state, rows, " + state_label('product_state') + " AS decode FROM dist",
    "SELECT CAST(row_number() OVER (ORDER BY rows DESC, display_name, product_state NULLS FIRST) AS INTEGER) "
    "AS rank, display_name, product_state, rows, " + state_label('product_state') + " AS decode, "
    "greatest((SELECT count(*) FROM dist) - 30, 0) AS others FROM dist "
    "ORDER BY rows DESC, display_name, product_state NULLS FIRST LIMIT 30")
SOFTWARE_INSTALL_COUNTS_SQL = f"""
WITH k AS (
  SELECT resource_id AS rid, {nt('product_name_0')} AS name, {nt('product_version_0')} AS version
  FROM installed_software
  WHERE resource_id IN (SELECT ResourceID FROM devices WHERE ResourceID IS NOT NULL))
SELECT name AS product_name, count(DISTINCT rid) AS devices, count(*) AS installs,
       count(DISTINCT {ne('version')}) AS versions
FROM k WHERE {ne('name')} IS NOT NULL GROUP BY 1"""
CHILD_COVERAGE_SQL = _with(USERS_CTE, DEVICES_CTE, scoped_cte("u")) + ", ids AS (SELECT DISTINCT d_rid AS rid FROM s WHERE d_rid IS NOT NULL)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS \"table\", count(*) FILTER (WHERE rid IN (SELECT {c} FROM {t})) AS with_rows, "
        f"count(*) FILTER (WHERE rid NOT IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL)) AS without_rows FROM ids"
        for t, c in (("windows_update", "RESOURCEID"), ("installed_software", "resource_id"),
                     ("antivirus_product", "ResourceID"), ("firewall_product", "ResourceID"),
                     ("bitlocker", "ResourceID"), ("screensaver", "ResourceID"),
                     ("services", "ResourceID"), ("network_adapter", "ResourceID")))
FLEET_COMPLIANCE_SUMMARY_SQL = run_ctes(active=True) + """
SELECT platformName, count(*) AS devices,
  count(*) FILTER (WHERE antivirusEnabled) AS antivirus,
  count(*) FILTER (WHERE passwordManagerEnabled) AS password_manager,
  count(*) FILTER (WHERE autoUpdateEnabled) AS auto_update,
  count(*) FILTER (WHERE firewallEnabled) AS firewall,
  count(*) FILTER (WHERE encryptionEnabled) AS encryption,
  count(*) FILTER (WHERE screenLockEnabled) AS screen_lock,
  count(*) FILTER (WHERE antivirusEnabled AND passwordManagerEnabled AND autoUpdateEnabled
                     AND firewallEnabled AND encryptionEnabled AND screenLockEnabled) AS all_six
FROM tagged WHERE rejection_reason IS NULL GROUP BY 1"""
USER_COMPLIANCE_ROLLUP_SQL = run_ctes(active=True) + """
SELECT personnelId, count(*) AS devices,
  count(*) FILTER (WHERE antivirusEnabled AND passwordManagerEnabled AND autoUpdateEnabled) AS core_compliant,
  count(*) FILTER (WHERE antivirusEnabled AND passwordManagerEnabled AND autoUpdateEnabled
                     AND coalesce(firewallEnabled, false) AND coalesce(encryptionEnabled, false)
                     AND coalesce(screenLockEnabled, false)) AS fully_compliant
FROM tagged WHERE rejection_reason IS NULL GROUP BY 1"""
RUN_FUNNEL_SQL = run_ctes(active=True) + f"""
SELECT * FROM (VALUES
  ('users_loaded', (SELECT count(*) FROM u)),
  ('users_active', (SELECT count(*) FROM ua)),
  ('devices_scoped', (SELECT count(*) FROM s0)),
  ('devices_dropped_by_prefix', (SELECT count(*) FROM s0) - (SELECT count(*) FROM s)),
  ('records_assembled', (SELECT count(*) FROM tagged)),
  ('devices_unmatched', (SELECT count(DISTINCT d_ord) FROM s WHERE d_ord NOT IN (SELECT d_ord FROM pairs))),
  ('rejected_missing_personnelId', (SELECT count(*) FROM tagged WHERE rejection_reason = 'missing_personnelId')),
  ('rejected_empty_applist', (SELECT count(*) FROM tagged WHERE rejection_reason = 'empty_applist')),
  ('rejected_missing_externalId', (SELECT count(*) FROM tagged WHERE rejection_reason = 'missing_externalId')),
  ('rejected_duplicate_externalId', (SELECT count(*) FROM tagged WHERE rejection_reason = 'duplicate_externalId')),
  ('accepted', (SELECT count(*) FROM tagged WHERE rejection_reason IS NULL))
) t(stage, rows)"""
REGISTRY_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", {c} AS resource_id, _ord FROM {t} "
    f"WHERE {c} IN (SELECT ResourceID FROM devices WHERE ResourceID IS NOT NULL)"
    for t, c in (("windows_update", "RESOURCEID"), ("installed_software", "resource_id"),
                 ("antivirus_product", "ResourceID"), ("firewall_product", "ResourceID"),
                 ("bitlocker", "ResourceID"), ("screensaver", "ResourceID"),
                 ("services", "ResourceID"), ("network_adapter", "ResourceID")))
RESOURCE_ID_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", _ord, {c} AS resource_id FROM {t}"
    for t, c in (("devices", "ResourceID"), ("windows_update", "RESOURCEID"),
                 ("installed_software", "resource_id"), ("antivirus_product", "ResourceID"),
                 ("firewall_product", "ResourceID"), ("bitlocker", "ResourceID"),
                 ("screensaver", "ResourceID"), ("services", "ResourceID"),
                 ("network_adapter", "ResourceID")))

_OVERLAY = ("SELECT * REPLACE (true AS antivirusEnabled, {'antivirusApps': ['Test Mode']} AS antivirusExplanation, "
            "true AS autoUpdateEnabled, 'Auto download and install' AS autoUpdateExplanation, "
            "true AS passwordManagerEnabled, {'passwordManagerApps': ['Test Mode']} AS passwordManagerExplanation, "
            "true AS encryptionEnabled, {'bootPartitionEncryptionDetails': {'partitionFileVault2Percent': 100::BIGINT, "
            "'partitionFileVault2State': 'ENCRYPTED', 'partitionName': 'C:'}} AS encryptionExplanation, "
            "true AS screenLockEnabled, 'ScreenLock delay is 15 minutes' AS screenLockExplanation, "
            "15::BIGINT AS screenLockTime)")
TEST_OVERLAY_SQL = TABLE_MODE + f"{_OVERLAY} FROM (SELECT {PAYLOAD_COLUMNS} FROM pl)"
SANDBOX_REWRITE_SQL = TABLE_MODE + (
    f"SELECT * REPLACE (replace(personnelId, '@corp.example', '@sandbox.corp.example') AS personnelId) "
    f"FROM (SELECT {PAYLOAD_COLUMNS} FROM pl)")
COMPLIANCE_TEST_PUSH_SQL = run_ctes(active=True) + \
    f"{_OVERLAY} FROM (SELECT {PAYLOAD_COLUMNS} FROM tagged WHERE rejection_reason IS NULL)"

DEPARTMENT_COMPLIANCE_GAPS_SQL = run_ctes(active=True) + """
SELECT u_department AS department, count(*) AS devices,
  count(*) FILTER (WHERE NOT coalesce(antivirusEnabled, false)) AS missing_antivirus,
  count(*) FILTER (WHERE NOT coalesce(passwordManagerEnabled, false)) AS missing_password_manager,
  count(*) FILTER (WHERE NOT coalesce(autoUpdateEnabled, false)) AS missing_auto_update,
  count(*) FILTER (WHERE NOT coalesce(firewallEnabled, false)) AS missing_firewall,
  count(*) FILTER (WHERE NOT coalesce(encryptionEnabled, false)) AS missing_encryption,
  count(*) FILTER (WHERE NOT coalesce(screenLockEnabled, false)) AS missing_screen_lock,
  count(*) FILTER (WHERE NOT (coalesce(antivirusEnabled, false) AND coalesce(passwordManagerEnabled, false)
      AND coalesce(autoUpdateEnabled, false) AND coalesce(firewallEnabled, false)
      AND coalesce(encryptionEnabled, false) AND coalesce(screenLockEnabled, false))) AS not_fully_compliant
FROM tagged WHERE rejection_reason IS NULL GROUP BY 1"""
STALE_INVENTORY_REPORT_SQL = _with(USERS_CTE, DEVICES_CTE, scoped_cte("u")) + \
    ", ids AS (SELECT DISTINCT d_rid AS rid FROM s WHERE d_rid IS NOT NULL)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS \"table\", count(*) AS devices_with_rows, "
        f"count(*) FILTER (WHERE newest < (SELECT max(timestamp0) FROM {t}) "
        f"- INTERVAL 30 DAY) AS stale_devices, min(newest) AS oldest_newest_scan "
        f"FROM (SELECT {c} AS rid, max(timestamp0) AS newest FROM {t} WHERE {c} IN (SELECT rid FROM ids) "
        f"GROUP BY 1)"
        for t, c in (("windows_update", "RESOURCEID"), ("installed_software", "resource_id"),
                     ("antivirus_product", "ResourceID"), ("firewall_product", "ResourceID"),
                     ("bitlocker", "ResourceID"), ("screensaver", "ResourceID"),
                     ("services", "ResourceID"), ("network_adapter", "ResourceID")))

SOFTWARE_VERSION_DRIFT_SQL = """
WITH items AS (
  SELECT DISTINCT resource_id AS rid, product_name_0 AS name, product_version_0 AS version
  FROM installed_software
  WHERE resource_id IS NOT NULL AND product_name_0 NOT IN ('', 'null', 'NULL', 'Null')
    AND product_version_0 NOT IN ('', 'Unknown', 'null', 'NULL', 'Null')),
common AS (
  SELECT name, version FROM items GROUP BY name, version
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, version) = 1)
SELECT i.name AS product_name, any_value(c.version) AS common_version,
       count(DISTINCT i.version) AS versions, count(DISTINCT i.rid) AS devices,
       count(DISTINCT i.rid) - count(DISTINCT i.rid) FILTER (WHERE i.version = c.version) AS drifted_devices
FROM items i JOIN common c ON i.name = c.name GROUP BY i.name
"""

STALE_SCAN_REPORT_SQL = _with(USERS_CTE, DEVICES_CTE, scoped_cte("u")) + \
    ", ids AS (SELECT DISTINCT d_rid AS rid FROM s WHERE d_rid IS NOT NULL)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS \"table\", rid AS resource_id, newest AS newest_scan, "
        f"(epoch_us(latest) - epoch_us(newest)) // 86400000000 AS days_old "
        f"FROM (SELECT {c} AS rid, max(timestamp0) AS newest FROM {t} WHERE {c} IN (SELECT rid FROM ids) GROUP BY 1), "
        f"(SELECT max(timestamp0) AS latest FROM {t}) WHERE epoch_us(latest) - epoch_us(newest) > 30 * 86400000000"
        for t, c in (("windows_update", "RESOURCEID"), ("installed_software", "resource_id"),
                     ("antivirus_product", "ResourceID"), ("firewall_product", "ResourceID"),
                     ("bitlocker", "ResourceID"), ("screensaver", "ResourceID"),
                     ("services", "ResourceID"), ("network_adapter", "ResourceID")))

LEAVER_DEVICES_SQL = _with(USERS_CTE, PERSONNEL_CTE, DEVICES_CTE, scoped_cte("u"), pairs_cte("u")) + """
, staff AS (
  SELECT DISTINCT u_ord, u_email, employment = 'active' AS active,
         coalesce(contains(u_email, '@') AND p_status = 'FORMER_EMPLOYEE' AND NOT p_error, false) AS leaver
  FROM hr)
SELECT p.d_ord AS device_ord, any_value(p.d_rid) AS resource_id, any_value(d.Netbios_Name0) AS machine_name,
       any_value(d.Last_Logon_Timestamp0) AS last_logon,
       list_sort(list(DISTINCT x.u_email) FILTER (WHERE x.leaver)) AS emails
FROM pairs p JOIN staff x USING (u_ord) JOIN (SELECT DISTINCT * FROM devices) d ON d._ord = p.d_ord
GROUP BY p.d_ord HAVING bool_or(x.leaver) AND NOT bool_or(x.active)"""

_OUTCOMES_SQL = f"""WITH outcomes AS (
  SELECT request_id, {nt('target')} AS target, http_status, attempt, {nt('message')} AS message, sent_at
  FROM service_attempts WHERE operation = 'deliver'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, _ord DESC) = 1)"""
DELIVERY_RECEIPTS_BY_STATUS_SQL = _OUTCOMES_SQL + """
SELECT http_status, attempt AS attempts, count(*) AS receipts FROM outcomes GROUP BY ALL"""
UNDELIVERED_RECORDS_SQL = _OUTCOMES_SQL + """
, ranked AS (
  SELECT *, coalesce(http_status >= 400, true) AS failed,
         row_number() OVER (PARTITION BY target ORDER BY sent_at DESC, request_id DESC) AS place
  FROM outcomes WHERE target IS NOT NULL),
totals AS (
  SELECT target, coalesce(min(place) FILTER (WHERE NOT failed) - 1, count(*)) AS failures FROM ranked GROUP BY target)
SELECT r.target AS externalId, http_status, attempt AS attempts, message,
       coalesce(http_status = 429 OR http_status >= 500, true) AS retryable, failures
FROM ranked r JOIN totals USING (target) WHERE place = 1 AND failed"""
SERVICE_PRESSURE_SQL = f"""
SELECT {nt('operation')} AS operation, time_bucket(INTERVAL 5 minutes, sent_at) AS window_start, count(*) AS requests,
       count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status >= 500) AS server_errors, count(*) FILTER (http_status IS NULL) AS no_response
FROM (SELECT DISTINCT * FROM service_attempts) GROUP BY ALL"""
_CHILD_IDS = {"installed_software": "resource_id"}
_REQUIRED = ("users", "devices", "windows_update", "installed_software")


def _profile(table: str) -> str:
    rid, child = _CHILD_IDS.get(table, "ResourceID"), table not in ("users", "devices")
    unknown = f"{rid} IS NOT NULL AND {rid} NOT IN (SELECT ResourceID FROM devices WHERE ResourceID IS NOT NULL)"
    return f"""
SELECT '{table}' AS "table", {table in _REQUIRED} AS required, true AS present, count(*) AS rows,
       count(*) - count(DISTINCT _ord) AS repeated_rows, count(*) FILTER ({rid} IS NULL) AS null_ids,
       count(*) FILTER ({unknown if child else 'false'}) AS unknown_ids,
       {'max(timestamp0)' if child else 'NULL::TIMESTAMPTZ'} AS newest_scan
FROM {table}"""


SOURCE_PREFLIGHT_SQL = " UNION ALL ".join(map(_profile, (
    *_REQUIRED, "antivirus_product", "firewall_product", "bitlocker", "screensaver", "services", "network_adapter")))

ENCRYPTION_GAPS_SQL = f"""
WITH scans AS (
  SELECT ResourceID AS resource_id, upper(coalesce({ne(nt('DriveLetter'))}, 'C:')) AS drive, timestamp0 AS seen,
         coalesce({strip(nt('ProtectionStatus'))} = '1' AND {as_int(nt('EncryptionPercentage'))} = 100, false) AS encrypted
  FROM bitlocker WHERE ResourceID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY resource_id, drive, seen ORDER BY _ord DESC) = 1),
placed AS (
  SELECT *, lead(seen) OVER w AS following, row_number() OVER w
         - row_number() OVER (PARTITION BY resource_id, drive, encrypted ORDER BY seen) AS series
  FROM scans WINDOW w AS (PARTITION BY resource_id, drive ORDER BY seen))
SELECT resource_id, drive, min(seen) AS unencrypted_from, max(seen) AS last_seen,
       arg_max({{'next': following}}, seen).next AS encrypted_at, count(*) AS scans
FROM placed WHERE NOT encrypted GROUP BY resource_id, drive, series"""

SERVICE_OUTAGES_SQL = f"""
WITH requests AS (
  SELECT DISTINCT _ord, {nt('operation')} AS operation, {nt('target')} AS target, sent_at,
         coalesce(http_status >= 500, true) AS failed FROM service_attempts),
starts AS (
  SELECT *, coalesce(sent_at - lag(sent_at) OVER (PARTITION BY operation ORDER BY sent_at) > INTERVAL 15 SECOND, true) AS fresh
  FROM requests WHERE failed),
numbered AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY operation ORDER BY sent_at ROWS UNBOUNDED PRECEDING) AS outage FROM starts),
outages AS (
  SELECT operation, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS failures, count(DISTINCT target) AS targets
  FROM numbered GROUP BY operation, outage)
SELECT o.*, (SELECT count(*) FROM requests r WHERE r.operation IS NOT DISTINCT FROM o.operation
             AND r.sent_at BETWEEN o.started_at AND o.ended_at) AS attempts
FROM outages o"""

SOFTWARE_OVERLAP_SQL = f"""
WITH items AS (
  SELECT DISTINCT resource_id AS rid, {nt('product_name_0')} AS name FROM installed_software
  WHERE resource_id IN (SELECT ResourceID FROM devices WHERE ResourceID IS NOT NULL)),
listed AS (
  SELECT 'antivirus' AS list, * FROM items WHERE regexp_matches(lower(name), '{AV_RE}')
  UNION ALL SELECT 'password_manager', * FROM items WHERE regexp_matches(lower(name), '{PM_RE}')),
products AS (SELECT list, name, list(rid) AS devices FROM listed GROUP BY ALL)
SELECT a.list, a.name AS product_a, b.name AS product_b, len(list_intersect(a.devices, b.devices)) AS "both",
       len(a.devices) - len(list_intersect(a.devices, b.devices)) AS only_a,
       len(b.devices) - len(list_intersect(a.devices, b.devices)) AS only_b
FROM products a JOIN products b ON a.list = b.list AND a.name < b.name"""

SIGNAL_CHANGES_SQL = f"""
WITH scans AS (
  SELECT 'encryptionEnabled' AS signal, ResourceID AS resource_id, _ord, timestamp0,
         coalesce({strip(nt('ProtectionStatus'))} = '1' AND {as_int(nt('EncryptionPercentage'))} = 100, false) AS enabled FROM bitlocker
  UNION SELECT 'screenLockEnabled', ResourceID, _ord, timestamp0, {flag(nt('IsEnabled'))} AND {flag(nt('IsSecure'))} FROM screensaver
  UNION SELECT 'autoUpdateEnabled', RESOURCEID, _ord, timestamp0, coalesce({strip(nt('auoptions0'))} = '4', false) FROM windows_update)
SELECT signal, resource_id, enabled, _ord AS changed_ord, timestamp0 AS scanned_at FROM scans WHERE resource_id IS NOT NULL
QUALIFY enabled <> lag(enabled) OVER (PARTITION BY signal, resource_id ORDER BY _ord)"""

UNCONFIRMED_ANTIVIRUS_SQL = run_ctes(active=True) + f"""
, labels AS (SELECT ResourceID AS rid, list(DISTINCT {state_label(nt('product_state0'))}) AS labels
             FROM antivirus_product WHERE ResourceID IS NOT NULL GROUP BY 1)
SELECT t.externalId, t.personnelId, t.alias, coalesce(r.av_reg_names, []) AS products,
       CASE WHEN labels = ['DISABLED'] THEN 'DISABLED' ELSE 'UNKNOWN' END AS state
FROM tagged t JOIN r USING (u_ord, d_ord) JOIN labels ON labels.rid = r.d_rid
WHERE t.rejection_reason IS NULL AND r.av_names IS NULL AND coalesce({strip('r.d_sense')}, '') = ''
  AND NOT list_contains(labels, 'ENABLED')"""

DELIVERY_RECONCILIATION_SQL = run_ctes(active=True) + f"""
, held AS (SELECT {nt('target')} AS id, max(sent_at) AS last_delivered FROM service_attempts
           WHERE operation = 'deliver' AND http_status < 400 AND {nt('target')} IS NOT NULL GROUP BY 1),
current AS (SELECT externalId AS id FROM tagged WHERE rejection_reason IS NULL)
SELECT id AS externalId, 'missing' AS state, NULL::TIMESTAMPTZ AS last_delivered, []::VARCHAR[] AS reasons
FROM current WHERE id NOT IN (SELECT id FROM held)
UNION ALL
SELECT id, 'obsolete', last_delivered, coalesce(
  (SELECT list_sort(list(DISTINCT rejection_reason)) FROM tagged t WHERE t.externalId = held.id), [])
FROM held WHERE id NOT IN (SELECT id FROM current)"""

_NEW_AV_RE = _sig_re(tuple(s for s in R.antivirus_signatures if s != "defender"))
_NEW_PM_RE = _sig_re((*R.password_manager_signatures, "keepassxc"))


def _verdict_changes(signal: str, old: str, new: str, otherwise: str) -> str:
    return f"""
SELECT externalId, personnelId, '{signal}' AS signal, bool_or(old) AS enabled_before, bool_or(new) AS enabled_after,
       list_sort(list(DISTINCT name) FILTER (WHERE old <> new)) AS products
FROM (SELECT t.externalId, t.personnelId, i.name, regexp_matches(lower(i.name), '{old}') AS old, regexp_matches(lower(i.name), '{new}') AS new
      FROM tagged t JOIN r USING (u_ord, d_ord) JOIN sw_items i ON i.rid = r.d_rid
      WHERE t.rejection_reason IS NULL AND NOT ({otherwise}))
GROUP BY externalId, personnelId HAVING bool_or(old) <> bool_or(new)"""


RULE_CHANGE_PREVIEW_SQL = run_ctes(active=True) + _verdict_changes(
    "antivirusEnabled", AV_RE, _NEW_AV_RE, f"coalesce({strip('r.d_sense')}, '') <> '' OR r.av_rows > 0"
) + "\nUNION ALL" + _verdict_changes("passwordManagerEnabled", PM_RE, _NEW_PM_RE, "false")
