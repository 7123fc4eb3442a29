"""Compliance rules as Column builders.

Each builder maps raw inventory text to one field of the compliance payload. They are
pure expressions, so Catalyst keeps them inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcomply.config import DEFAULT_RULES, Rules
from fleetcomply.functions.text import parse_int, strip

# A signature counts only as a whole word: no Unicode letter, digit or underscore
# directly before or after it.
_WORD_CHAR = r"[\p{L}\p{N}_]"


def _quote(text: str) -> str:
    """Quote text literally for a Java regex."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def signature_pattern(signatures: tuple[str, ...]) -> str:
    """One Java regex matching any signature as a whole word of lower-cased text."""
    alternation = "|".join(_quote(s) for s in signatures)
    return f"(?<!{_WORD_CHAR})(?:{alternation})(?!{_WORD_CHAR})"


def matches_signatures(name: Column, signatures: tuple[str, ...]) -> Column:
    """True when the lower-cased name contains a signature as a whole word."""
    return F.coalesce(F.lower(name).rlike(signature_pattern(signatures)), F.lit(False))


def is_antivirus_name(name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return matches_signatures(name, rules.antivirus_signatures)


def is_password_manager_name(name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return matches_signatures(name, rules.password_manager_signatures)


def product_state_enabled(state: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True / false for known security-center state codes, null for any other value."""
    code = parse_int(state)
    return (F.when(code.isin(*rules.product_states_enabled), F.lit(True))
            .when(code.isin(*rules.product_states_disabled), F.lit(False)))


def product_state_label(state: Column, rules: Rules = DEFAULT_RULES) -> Column:
    enabled = product_state_enabled(state, rules)
    return (F.when(enabled, F.lit("ENABLED"))
            .when(~enabled, F.lit("DISABLED"))
            .otherwise(F.lit("UNKNOWN")))


def platform_name(os_name: Column) -> Column:
    """Platform of an OS string by the first substring rule that holds; default WINDOWS."""
    s = F.lower(F.coalesce(os_name, F.lit("")))
    return (F.when(s.contains("windows"), F.lit("WINDOWS"))
            .when(s.contains("mac") | s.contains("darwin"), F.lit("MACOS"))
            .when(s.contains("linux"), F.lit("LINUX"))
            .when(s.contains("android"), F.lit("ANDROID"))
            .otherwise(F.lit("WINDOWS")))


def valid_serial(serial: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The serial unchanged (untrimmed) unless it is blank or a known placeholder."""
    norm = F.lower(strip(serial))
    return F.when(~norm.isin("", *rules.placeholder_serials), serial)


def personnel_id(principal: Column) -> Column:
    """``email:`` plus the principal name, only if the name contains an at sign."""
    return F.when(principal.contains("@"), F.concat(F.lit("email:"), principal))


def external_id(serial_ok: Column, directory_id: Column, resource_id: Column) -> Column:
    """Upsert key: valid serial, else directory id, else the numeric id as text."""
    return F.coalesce(serial_ok, directory_id, resource_id.cast("string"))


def update_option_text(option: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Meaning of a stripped auoptions0 code; anything unlisted is ``Unknown``."""
    expr = None
    for code, text in rules.update_options.items():
        expr = (F.when(option == F.lit(code), F.lit(text)) if expr is None
                else expr.when(option == F.lit(code), F.lit(text)))
    return expr.otherwise(F.lit(rules.update_unknown_text))
