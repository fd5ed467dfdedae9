"""Property tests: expressions against plain-Python statements of the same rules.

Each Hypothesis example is a whole list of generated values, checked in one
Spark job, so many cases run without one job per value.
"""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formwarden.functions import deid
from formwarden.functions.text import parse_iso_utc, slug, url_form_id, variant_text
from tests import model

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ019 _-:!*./éÅ\t")), max_size=24)


def column_of(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_slugs_are_table_names(spark, names):
    made = column_of(spark, names).select(slug(F.col("v")).alias("once"))
    for once, twice in made.select("once", slug(F.col("once"))).collect():
        assert once == twice
        assert once and set(once) <= set("abcdefghijklmnopqrstuvwxyz0123456789_")
        assert once[0] != "_" and once[-1] != "_" and "__" not in once


def test_slug_examples(spark):
    examples = {
        "Patient Intake": "patient_intake", "  Flu -- 2026!  ": "flu_2026", "Übung A": "bung_a",
        "***": "unnamed_form", "": "unnamed_form", "a_b": "a_b",
    }
    got = [r[0] for r in column_of(spark, list(examples)).select(slug(F.col("v"))).collect()]
    assert got == list(examples.values())


def py_age(v):
    if re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        low = (int(v) // 10) * 10
        return f"{low}-{low + 9}"
    return v


AGES = st.one_of(
    st.integers(-10**6, 10**6).map(str),
    st.tuples(st.sampled_from(["", " ", "  "]), st.sampled_from(["", "+", "-"]), st.integers(0, 999),
              st.sampled_from(["", " "])).map(lambda t: f"{t[0]}{t[1]}{t[2]:03d}{t[3]}"),
    TEXT,
)


@SETTINGS
@given(st.lists(AGES, min_size=1, max_size=200))
def test_age_bands_match_rule(spark, values):
    got = [r[0] for r in column_of(spark, values).select(deid.generalize_age(F.col("v"))).collect()]
    assert got == [py_age(v) for v in values]


DATES = st.one_of(
    st.tuples(st.integers(0, 9999), st.integers(0, 99), st.integers(0, 99)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
    TEXT,
)


@SETTINGS
@given(st.lists(DATES, min_size=1, max_size=200))
def test_dates_match_rule(spark, values):
    got = [r[0] for r in column_of(spark, values).select(deid.generalize_date(F.col("v"))).collect()]
    assert got == [v[:7] if re.match(r"^[0-9]{4}-[0-9]{2}", v) else v for v in values]


FORM_IDS = st.text(alphabet=st.sampled_from(list("aZ09_-")), min_size=1, max_size=8)


@SETTINGS
@given(st.lists(st.tuples(FORM_IDS, st.integers(0, 5)), min_size=1, max_size=200))
def test_links_carry_the_form_id(spark, cases):
    links = [
        "https://forms.example/form?id={}", "https://forms.example/r/{}", "https://forms.example/x/r/{}?lang=en",
        "https://forms.example/?origin=x&id={}", "https://forms.example/r/other?id={}#top",
        "https://forms.example/form?id=&id={}",
    ]
    urls = [links[kind].format(form) for form, kind in cases]
    got = [r[0] for r in column_of(spark, urls).select(url_form_id(F.col("v"))).collect()]
    assert got == [form for form, _ in cases]


def test_link_examples(spark):
    examples = {"https://forms.example/?id=a%2Bb+c": "a+b c", "https://forms.example/form": None, "no link": None}
    got = [r[0] for r in column_of(spark, list(examples)).select(url_form_id(F.col("v"))).collect()]
    assert got == list(examples.values())


JSON_VALUES = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-10**9, 10**9), TEXT),
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.sampled_from("abc"), inner, max_size=3)),
    max_leaves=5,
)


@SETTINGS
@given(st.lists(JSON_VALUES, min_size=1, max_size=100))
def test_answer_text_of_json_values(spark, values):
    docs = [json.dumps({"x": v}) for v in values]
    df = column_of(spark, docs)
    got = [r[0] for r in df.select(variant_text(F.try_variant_get(F.parse_json("v"), "$.x", "variant"))).collect()]
    want = []
    for v in values:
        if isinstance(v, (dict, list)):
            want.append(json.dumps(v, separators=(",", ":"), sort_keys=True))
        else:
            want.append(model.text(v))
    # Objects come back with sorted keys from a parsed value; compare parsed JSON there.
    for g, w, v in zip(got, want, values):
        if isinstance(v, (dict, list)):
            assert json.loads(g) == json.loads(w)
        else:
            assert g == w


STAMPS = st.one_of(
    st.datetimes().map(lambda d: d.strftime("%Y-%m-%dT%H:%M:%SZ")),
    st.datetimes().map(lambda d: d.strftime("%Y-%m-%d")),
    st.sampled_from(["yesterday", "2024", "2024-01-01T25:00:00Z", "", "now"]),
)


@SETTINGS
@given(st.lists(STAMPS, min_size=1, max_size=100))
def test_iso_times_match_rule(spark, values):
    got = [r[0] for r in column_of(spark, values).select(parse_iso_utc(F.col("v"))).collect()]
    assert got == [model.parse_iso(v) for v in values]
