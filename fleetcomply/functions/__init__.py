"""Column builders: text cleaning and the compliance rules."""

from fleetcomply.functions.rules import (
    external_id,
    is_antivirus_name,
    is_password_manager_name,
    matches_signatures,
    personnel_id,
    platform_name,
    product_state_enabled,
    product_state_label,
    signature_pattern,
    update_option_text,
    valid_serial,
)
from fleetcomply.functions.text import (
    first_non_empty,
    is_blank,
    lower_stripped_or_empty,
    non_empty,
    null_token,
    parse_flag,
    parse_int,
    strip,
)

__all__ = [
    "external_id", "first_non_empty", "is_antivirus_name", "is_blank",
    "is_password_manager_name", "lower_stripped_or_empty", "matches_signatures",
    "non_empty", "null_token", "parse_flag", "parse_int", "personnel_id",
    "platform_name", "product_state_enabled", "product_state_label",
    "signature_pattern", "strip", "update_option_text", "valid_serial",
]
