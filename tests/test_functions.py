import math

import pytest
from pyspark.sql import functions as F

from claimcheck.functions import fields, numbers, text
from claimcheck.sources.schemas import CUSTOM_FIELD


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def run(spark, values, fn, typ="string"):
    rows = one_col(spark, values, typ).select(fn(F.col("x")).alias("y")).collect()
    return [r.y for r in rows]


def test_int_text(spark):
    got = run(spark, ["123.0", " 42 ", "1.9E+11", "N/A", None, "", "NaN", "inf", "-5.7", "1_000", "0x10", "12abc"],
              numbers.int_text)
    assert got == ["123", "42", "190000000000", None, None, None, None, None, "-5", None, None, None]


def test_money_and_float(spark):
    assert run(spark, ["$1,234.50", "59.9", "N/A", "-", "1.2.3", None], numbers.money_to_float) == [
        1234.5, 59.9, None, None, None, None]
    assert run(spark, ["$5", " 7.25 ", "pearl blue", "1e3", "NaN"], numbers.to_float) == [None, 7.25, None, 1000.0, None]


def test_normalize_pct(spark):
    got = run(spark, ["30%", "0.3", "30", "Take 30% off", "none", None, "1", "0.5"], numbers.normalize_pct)
    assert got == [0.3, 0.3, 0.3, 0.3, 0.0, None, 0.01, 0.5]


def test_first_digits_pct(spark):
    assert run(spark, ["30% OFF", "Take 40% off", "abc", None, "0"], numbers.first_digits_pct) == [
        0.3, 0.4, None, None, 0.0]


def test_round_half_even(spark):
    got = run(spark, [0.125, 0.135, 2.675, 1.005, None], numbers.round_half_even, "double")
    assert got[0] == 0.12 and got[1] == 0.14 and got[4] is None
    assert all(g is None or math.isclose(g, round(g, 2)) for g in got)


def test_clean_html(spark):
    got = run(spark, [
        "<p>Hi&nbsp;there</p>  <b>x</b>",
        "no markup &amp; entities",
        "&amp;lt;b&amp;gt; <i>t</i>",
        "a &lt;b&gt; c <br/>",
        None,
        "only < one",
    ], text.clean_html)
    assert got == ["Hi there x", "no markup &amp; entities", "&lt;b&gt; t", "a c", None, "only < one"]


def test_normalize_header(spark):
    got = run(spark, ["Dept #", " UPC (optional) ", "Retail $", "Change %", "fashion_style-no."], text.normalize_header)
    assert got == ["dept", "upcoptional", "retail$", "change%", "fashionstyleno"]


def test_custom_field_lookup(spark):
    # Made-up custom field lists for the test.
    df = spark.createDataFrame([
        ([("a", "1"), ("buyer_x", None), ("buyer_y", "B"), ("a", "2")],),
        ([("buyer_" + "z" * 60, "long"), ("buyer_ok", "K")],),
        ([],),
    ], f"f array<{CUSTOM_FIELD.simpleString()}>")
    rows = df.select(
        fields.custom_field(F.col("f"), "a").alias("a"),
        fields.first_field_by_prefix(F.col("f"), "buyer_", 30, 50).alias("b"),
    ).collect()
    assert [(r.a, r.b) for r in rows] == [("1", "B"), (None, "K"), (None, None)]


@pytest.mark.parametrize("text_in,expected", [("1000", True), ("69999", True), ("123", False), ("abc", False)])
def test_worksheet_numbers(spark, text_in, expected):
    from claimcheck.operators.tickets import worksheet_numbers
    got = run(spark, [f" {text_in} \n\n junk"], worksheet_numbers)[0]
    assert (text_in in got) == expected
