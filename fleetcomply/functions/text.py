"""Text cleaning as native Column expressions (no Python UDFs).

Inventory exports carry every value as raw text. These builders give the job one
meaning for "missing", "stripped", "integer" and "true" across all tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcomply.config import DEFAULT_RULES, Rules

# Leading or trailing white space as Python's str.strip() sees it: Unicode white space
# plus the four ASCII information separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# An integer as a plain decimal literal: optional sign, ASCII digits.
_INT_LITERAL = r"^[+-]?[0-9]+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode included; null stays null."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def null_token(c: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Null when the cell is exactly one of the null tokens, else the cell unchanged."""
    return F.when(~c.isin(*rules.null_tokens), c)


def non_empty(c: Column) -> Column:
    """Null for null or empty text; spaces and ``0`` are kept as values."""
    return F.when(c != F.lit(""), c)


def first_non_empty(cols: Iterable[Column]) -> Column:
    """The first value that is neither null nor empty text, else null."""
    cols = [non_empty(c) for c in cols]
    if not cols:
        return F.lit(None).cast("string")
    return cols[0] if len(cols) == 1 else F.coalesce(*cols)


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | (strip(c) == F.lit(""))


def parse_int(c: Column) -> Column:
    """A 64-bit integer from text like ``' 42'`` or ``'-7'``; anything else gives null.

    Decimal points (``100.0``), words and out-of-range values give null.
    """
    s = strip(c.cast("string"))
    return F.when(s.rlike(_INT_LITERAL), s.try_cast("bigint"))


def parse_flag(c: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """A strict boolean from a text flag: only ``true``, ``1``, ``t`` and ``yes`` count.

    Comparison is after stripping and lower-casing; null and every other value are false.
    A boolean column keeps its value, with null as false.
    """
    text = F.lower(strip(c.cast("string")))
    return F.coalesce(text.isin(*rules.true_flags), F.lit(False))


def lower_stripped_or_empty(c: Column) -> Column:
    """Normalised join key: lower-cased stripped text, with null read as empty."""
    return F.lower(strip(F.coalesce(c, F.lit(""))))
