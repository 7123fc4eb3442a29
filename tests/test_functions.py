"""Column rules on small hand-made values (golden cases)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetcomply.functions import (
    first_non_empty,
    is_antivirus_name,
    is_password_manager_name,
    null_token,
    parse_flag,
    parse_int,
    personnel_id,
    platform_name,
    product_state_enabled,
    product_state_label,
    strip,
    valid_serial,
)


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_null_tokens_are_exact(spark):
    got = _apply(spark, ["NULL", "nULL", "None", "", "null", "Null", " NULL", None], null_token)
    assert got == [None, "nULL", "None", "", None, None, " NULL", None]


def test_strip_removes_unicode_white_space(spark):
    got = _apply(spark, ["  a b \t", " x　", "\x1cy\x1f", None, ""], strip)
    assert got == ["a b", "x", "y", None, ""]


def test_parse_int_accepts_only_plain_integers(spark):
    got = _apply(spark, [" 42 ", "-7", "+3", "100.0", "n/a", "", None, "1e3", "99999999999999999999"],
                 parse_int)
    assert got == [42, -7, 3, None, None, None, None, None, None]


def test_parse_flag_is_strict(spark):
    got = _apply(spark, [" YES ", "t", "y", "false", None, "1", "True", "on", "NULL"], parse_flag)
    assert got == [True, True, False, False, False, True, True, False, False]


def test_signatures_match_whole_words_only(spark):
    names = ["AVG Free", "avg-x", "avg_x", "Preset", "KeePassXC", "Éavg", "Trend Micro Agent",
             "Microsoft Defender", "", None, "1Password 8", "Keeper"]
    av = _apply(spark, names, is_antivirus_name)
    pm = _apply(spark, names, is_password_manager_name)
    assert av == [True, True, False, False, False, False, True, True, False, False, False, False]
    assert pm == [False, False, False, False, False, False, False, False, False, False, True, True]


def test_product_state_is_a_lookup(spark):
    states = ["397568", "393472", "1", "bad", " 266240 ", "266240.0", None]
    assert _apply(spark, states, product_state_enabled) == [True, False, None, None, True, None, None]
    assert _apply(spark, states, product_state_label) == [
        "ENABLED", "DISABLED", "UNKNOWN", "UNKNOWN", "ENABLED", "UNKNOWN", "UNKNOWN"]


def test_platform_name_first_rule_wins(spark):
    got = _apply(spark, ["Darwin", "Linux virtual machine", "iOS", None, "Windows 11",
                         "Android 14", "machine"], platform_name)
    assert got == ["MACOS", "MACOS", "WINDOWS", "WINDOWS", "WINDOWS", "ANDROID", "MACOS"]


def test_valid_serial_keeps_untrimmed_original(spark):
    got = _apply(spark, [" N/A ", "0", " AB1 ", "To Be Filled By O.E.M.", "", None, "  "], valid_serial)
    assert got == [None, None, " AB1 ", None, None, None, None]


def test_personnel_id_needs_an_at_sign(spark):
    got = _apply(spark, ["ann", "  Ann@corp.example ", None, "@"], personnel_id)
    assert got == [None, "email:  Ann@corp.example ", None, "email:@"]


@pytest.mark.parametrize("values,expected", [
    (("", " ", "x"), " "),
    (("", None, "0"), "0"),
    ((None, ""), None),
])
def test_first_non_empty(spark, values, expected):
    df = spark.createDataFrame([values], ", ".join(f"c{i} string" for i in range(len(values))))
    out = df.select(first_non_empty([F.col(c) for c in df.columns]).alias("o")).first().o
    assert out == expected
