"""Decoding rules against a plain-Python statement of them, on made-up tricky texts."""

from __future__ import annotations

import re


from shelfrank.config import MISSING_TIME
from shelfrank.functions import columns as C

# Made-up field texts covering signs, padding, overflow, line breaks and non-ASCII digits.
TEXTS = [
    None, "", "null", "NULL", " 12", "12 ", "+5", "-0", "007", "2147483647", "2147483648",
    "-2147483648", "-2147483649", "1.5", ".5", "5.", "1e3", "12.5-18.8", "1万+", "٣", "12\n",
    "abc", "0x10", "+", "-", ".", "9" * 30,
]


def blank(s):
    return s is None or s in ("", "null")


def int_ok(s):
    return re.fullmatch(r"[+-]?[0-9]+", s) is not None and -(2**31) <= int(s) < 2**31


def decimal_ok(s):
    return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) is not None


def test_rules_match_plain_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = df.select(
        "t",
        C.is_malformed_int("t").alias("bad_int"),
        C.is_malformed_decimal("t").alias("bad_dec"),
        C.blank_to_zero_int("t").alias("as_int"),
        C.digits_or_zero("t").alias("digits"),
        C.with_missing_time("t").alias("time"),
        C.province_key("t").alias("province"),
        C.is_true_flag("t").alias("flag"),
    ).collect()
    for r in got:
        s = r.t
        assert r.bad_int == (not blank(s) and not int_ok(s)), s
        assert r.bad_dec == (not blank(s) and not decimal_ok(s)), s
        if blank(s):
            assert r.as_int == 0
        elif int_ok(s):
            assert r.as_int == int(s), s
        fits = s is not None and re.fullmatch(r"[0-9]+", s) is not None and int(s) < 2**31
        assert r.digits == (int(s) if fits else 0), s
        assert r.time == (MISSING_TIME if s in (None, "") else s)
        assert r.province == ("null" if s in (None, "") else s)
        assert r.flag is (s == "true")
    doubles = df.where(~C.is_malformed_decimal("t")).select("t", C.blank_to_zero_double("t").alias("d")).collect()
    for r in doubles:
        assert r.d == (0.0 if blank(r.t) else float(r.t)), r.t


def test_platform_ids(spark):
    df = spark.createDataFrame([("TM",), ("JD",), ("FS",), ("tm",), (None,)], "platform string")
    assert [r.p for r in df.select(C.platform_id().alias("p")).collect()] == [1, 2, 3, None, None]
