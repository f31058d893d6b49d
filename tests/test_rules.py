"""Single rules: substring blocking, templates, ordering, codes, months."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feelink.functions import text
from feelink.operators import changes, linking, ordering, routing
from feelink.operators.substring import candidate_pairs, name_matches

ALPHABET = "ab%_\\ 病院"


@settings(max_examples=15, deadline=None)
@given(
    terms=st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=4), min_size=1, max_size=8, unique=True),
    names=st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8)), min_size=1, max_size=8),
    literal=st.booleans(),
)
def test_substring_search_equals_nested_loop(spark, terms, names, literal):
    t = spark.createDataFrame([(x,) for x in terms], "term STRING")
    f = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "account_id BIGINT, name STRING")
    searched = [tuple(r) for r in candidate_pairs(t, f, literal).select("term", "account_id").collect()]
    nested = t.join(f.filter("name IS NOT NULL"), name_matches(F.col("name"), F.col("term"), literal))
    nested = [tuple(r) for r in nested.select("term", "account_id").collect()]
    import re

    def matches(term, name):
        if name is None:
            return False
        if literal:
            return term in name
        pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term)
        return re.search(pattern, name, re.S) is not None

    brute = {(a, i) for a in terms for i, n in enumerate(names) if matches(a, n)}
    assert sorted(searched) == sorted(nested) == sorted(brute)


def test_long_names_are_searched_for_terms_of_many_lengths(spark):
    name = "".join(chr(0x4E00 + at * at % 9973) for at in range(10_000))
    terms = [name[at * 7 : at * 7 + at] for at in range(1, 101)] + [name[:50] + "x", "x"]
    found = candidate_pairs(
        spark.createDataFrame([(term,) for term in set(terms)], "term STRING"),
        spark.createDataFrame([(1, name), (2, name[:20]), (3, "")], "account_id BIGINT, name STRING"),
    )
    expected = {(term, at) for term in terms for at, held in ((1, name), (2, name[:20])) if term in held}
    assert {(row.term, row.account_id) for row in found.collect()} == expected


def test_render_template_rules(spark):
    df = spark.createDataFrame(
        [("1", "$Message and $start_date_local and $START_DATE and $unknown"), ("2", None)], "id STRING, text STRING"
    )
    params = [("$start_date", "2025-01-31 09:00:00"), ("$import_file", "a $1 b.xlsx"), ("$message", "done \\ $0 $import_file")]
    got = {r.id: r.t for r in df.select("id", text.render_template(F.col("text"), params).alias("t")).collect()}
    assert got["1"] == "done \\ $0 $import_file and 2025-01-31 09:00:00_local and 2025-01-31 09:00:00 and $unknown"
    assert got["2"] is None


def test_ordered_positions_match_a_global_sort(spark):
    rows = [(i % 7, None if i % 5 == 0 else f"k{i % 3}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "a INT, b STRING, c INT")
    order = ordering.asc_last("b", "a", "c")
    got = [(r.pos, r.c) for r in ordering.ordered_positions(df, order, "pos", 5).collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[0], r[2]))
    assert sorted(got) == [(i + 1, r[2]) for i, r in enumerate(want)]


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("g", i) for i in range(100)] + [("h", 5)], "g STRING, v INT")
    got = ordering.top_k_per_group(df, ["g"], [F.col("v").asc()], 3).collect()
    assert sorted((r.g, r.v) for r in got) == [("g", 0), ("g", 1), ("g", 2), ("h", 5)]


def test_code_and_text_rules(spark):
    df = spark.createDataFrame(
        [("1234567", "a b　c", None, "01"), ("0", "   ", "x", None), ("", "", None, None), ("42", "\tx", "y", "z")],
        "code STRING, name STRING, hi STRING, lo STRING",
    )
    got = df.select(
        text.pad_code("code").alias("p"), text.name_key("name").alias("k"), text.concat_code("hi", "lo").alias("c")
    ).collect()
    assert [(r.p, r.k, r.c) for r in got] == [
        ("1234567", "abc", "01"),
        (None, None, "x"),
        (None, None, None),
        ("000042", "\tx", "yz"),
    ]
    flags = spark.createDataFrame([(" TRUE ",), ("yes",), ("1",), (None,), ("True",)], "v STRING")
    assert [r.b for r in flags.select(text.lenient_boolean("v").alias("b")).collect()] == [True, False, False, False, True]
    months = spark.createDataFrame([("202501",), ("202412",)], "m STRING")
    assert [r.p for r in months.select(text.previous_month("m").alias("p")).collect()] == ["202412", "202411"]
    names = spark.createDataFrame([("Area One", "Br/a\\nch", None)], "a STRING, b STRING, c STRING")
    assert names.select(text.bundle_file_name("a", "b", "c").alias("f")).first().f == "Area_One-Branch-.xlsx"


def test_no_shared_month_fails(spark):
    positions = spark.createDataFrame([("202401", "1", "A", "P")], "yearmon STRING, site_code STRING, area_code STRING, position_code STRING")
    staff = spark.createDataFrame(
        [("202402", "A", "P", "r", "a", "b", "d")],
        "yearmon STRING, area_code STRING, position_code STRING, rep_name STRING, area_name STRING, branch_name STRING, district_name STRING",
    )
    try:
        routing.chosen_month(positions, staff, "202412")
    except routing.NoSharedMonth:
        pass
    else:
        raise AssertionError("expected NoSharedMonth")


def test_dates_from_numbers(spark):
    df = spark.createDataFrame([(20250131,), (0,), (None,), (20250231,), (2012331,)], "d INT")
    got = [r.x for r in df.select(changes.yyyymmdd_date(F.col("d")).alias("x")).collect()]
    assert got == [dt.date(2025, 1, 31), None, None, None, None]


def test_active_marker(spark):
    df = spark.createDataFrame([(0,), (None,), (20200101,)], "deleted_ymd INT")
    assert [r.a for r in df.select(linking.is_active().alias("a")).collect()] == [True, True, False]


def test_filters(spark):
    from feelink.operators import filters

    df = spark.createDataFrame([("202412", "A1"), ("202411", "A2"), ("202412", "A3")], "yearmon STRING, area STRING")
    assert filters.where_values(df, {"yearmon": "202412", "area": ["A1", "A2"]}).count() == 1
    keys = spark.createDataFrame([("A1",), ("A1",)], "area STRING")
    assert [r.area for r in filters.keep_existing(df, keys, ["area"]).collect()] == ["A1"]
    assert filters.keep_existing(df, keys, ["area"], exists=False).count() == 2
    flagged = {r.area: r.exists for r in filters.flag_existing(df, keys, ["area"]).collect()}
    assert flagged == {"A1": True, "A2": False, "A3": False}
