"""Column rules of the source systems."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.dates import feed_of, filename_date
from tallyframe.functions.text import address_block, decode_key, fixed_decimal, zip_plus4


def one(spark, expr, ddl, *values):
    return spark.createDataFrame([values], ddl).select(expr.alias("v")).first().v


def test_block_with_all_parts(spark):
    ddl = "a string, b string, c string, s string, z string, z4 string"
    block = address_block("a", "b", "c", "s", "z", "z4")
    got = one(spark, block, ddl, "9 New Rd", "Apt 2", "Reston ", "VA", "20190", "1234")
    assert got == "9 New Rd\rApt 2\rReston, VA 20190-1234"


def test_block_leaves_out_blank_second_line_and_suffix(spark):
    ddl = "a string, b string, c string, s string, z string, z4 string"
    block = address_block("a", "b", "c", "s", "z", "z4")
    assert one(spark, block, ddl, "9 New Rd", "  ", "Reston", "VA", "20190", None) == \
        "9 New Rd\rReston, VA 20190"
    # a null ZIP without a suffix makes the whole block null
    assert one(spark, block, ddl, "9 New Rd", None, "Reston", "VA", None, "") is None


def test_zip_plus4(spark):
    ddl = "z string, s string"
    assert one(spark, zip_plus4("z", "s"), ddl, "20190 ", "1234") == "20190-1234"
    assert one(spark, zip_plus4("z", "s"), ddl, "20190 ", " ") == "20190 "
    assert one(spark, zip_plus4("z", "s"), ddl, None, "1234") == ""


def test_decode_key(spark):
    assert one(spark, decode_key("k"), "k string", "in/Q1+report%282%29.xlsx") == \
        "in/Q1 report(2).xlsx"
    # an invalid escape keeps the text, with '+' as space
    assert one(spark, decode_key("k"), "k string", "in/a+b%zz.xlsx") == "in/a b%zz.xlsx"


def test_filename_date(spark):
    f = filename_date("n")
    assert one(spark, f, "n string", "XAAA_tradevol_20240229.txt") == dt.date(2024, 2, 29)
    assert one(spark, f, "n string", "XAAA_tradevol_20231301.txt") is None
    assert one(spark, f, "n string", "XAAA_notes.txt") is None
    assert one(spark, f, "n string", "X_20230915_20240305.txt") == dt.date(2023, 9, 15)
    assert one(spark, feed_of("n"), "n string", "XAAA_tradevol_20240229.txt") == "XAAA_tradevol"


def test_fixed_decimal(spark):
    got = one(spark, fixed_decimal(F.col("x")), "x decimal(20,5)", __import__("decimal").Decimal("1001.00999"))
    assert got == "1001.01"


def test_json_string_matches_python_escaping(spark):
    import json

    from tallyframe.functions.text import json_string

    samples = ["output/a.csv", 'q"uote\\back', "Région – Nord", "tab\tnew\nline\x01", "emoji 😀 \x7f"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.v for r in df.select(json_string("s").alias("v")).collect()]
    assert got == [json.dumps(s) for s in samples]


def _blank(v):
    return v is None or v.rstrip(" ") == ""


def _python_block(a1, a2, city, state, zip_code, zip4):
    zip_part = (None if zip_code is None else " " + zip_code) if _blank(zip4) else (
        " " + zip_code.rstrip(" ") + "-" + zip4 if not _blank(zip_code) else "")
    if zip_part is None:
        return None
    return ((a1 if not _blank(a1) else "") + ("\r" + a2 if not _blank(a2) else "")
            + ("\r" + city.rstrip(" ") if not _blank(city) else "")
            + (", " + state if not _blank(state) else "") + zip_part)


def _python_zip(zip_code, zip4):
    if _blank(zip4):
        return zip_code
    return zip_code.rstrip(" ") + "-" + zip4 if not _blank(zip_code) else ""


TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "  ", "A", "a b ", "Café", " 9 ", "1234"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT, TEXT, TEXT), min_size=1, max_size=60))
def test_block_and_zip_match_the_written_rules(spark, rows):
    ddl = "a string, b string, c string, s string, z string, z4 string"
    df = spark.createDataFrame(rows, ddl).select(
        address_block("a", "b", "c", "s", "z", "z4").alias("block"), zip_plus4("z", "z4").alias("zip"))
    got = [(r.block, r.zip) for r in df.collect()]
    assert got == [(_python_block(*r), _python_zip(r[4], r[5])) for r in rows]


def _python_name_date(name):
    import re

    found = re.search(r"[0-9]{8}", name)
    if not found:
        return None
    try:
        return dt.datetime.strptime(found.group(0), "%Y%m%d").date()
    except ValueError:
        return None


NAME_PART = st.one_of(st.sampled_from(["X_", "feed_", ".txt", ".gz", "_", "a"]),
                      st.integers(0, 10 ** 10).map(str),
                      st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
                      st.sampled_from(["20230229", "20241301", "20240431", "00000000"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(NAME_PART, min_size=1, max_size=4).map("".join), min_size=1, max_size=60))
def test_filename_date_matches_calendar_parsing(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.d for r in df.select(filename_date("n").alias("d")).collect()]
    assert got == [_python_name_date(n) for n in names]
