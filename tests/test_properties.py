"""Properties: normalisation is idempotent, shares sum to one, gap filling and histograms keep totals."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taxlens.functions import normalize_product_code, normalize_tin
from taxlens.operators import clustering as cl
from taxlens.plans.sales import category_share_of

tin_text = st.one_of(st.from_regex(r"\s{0,2}[0-9]{1,10}\s{0,2}", fullmatch=True), st.text(max_size=6))
code_text = st.one_of(st.from_regex(r"\s?[0-9]{1,4}(\.[0-9]{0,3})?\s?", fullmatch=True), st.text(max_size=5))


def _py_tin(s):
    t = s.strip(" \t\n\x0b\f\r")
    return t.zfill(8) if t.isascii() and t.isdigit() and 1 <= len(t) <= 8 else None


@settings(max_examples=15, deadline=None)
@given(st.lists(tin_text, min_size=1, max_size=40))
def test_tin_normalisation_is_idempotent_and_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    rows = df.select("raw", normalize_tin("raw").alias("t")).select(
        "raw", "t", normalize_tin("t").alias("tt")).collect()
    for r in rows:
        assert r["t"] == r["tt"]
        assert r["t"] == _py_tin(r["raw"])


@settings(max_examples=15, deadline=None)
@given(st.lists(code_text, min_size=1, max_size=40))
def test_code_normalisation_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    rows = df.select(normalize_product_code("raw").alias("c")).select(
        "c", normalize_product_code("c").alias("cc")).collect()
    for r in rows:
        assert r["c"] == r["cc"]
        if r["c"] is not None:
            assert "." in r["c"] and (not r["c"].endswith("0") or r["c"].endswith(".0"))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "3"]), st.sampled_from(["a", "b", None]),
                          st.integers(min_value=-50, max_value=500)), min_size=1, max_size=30))
def test_shares_sum_to_one(spark, rows):
    df = spark.createDataFrame([(t, c, Decimal(a)) for t, c, a in rows], "tin string, adg_code string, amount decimal(14,2)")
    sums = category_share_of(df).groupBy("tin").agg(F.sum("share").alias("s"), F.sum("amount").alias("a")).collect()
    for r in sums:
        if r["a"] != 0:
            assert abs(r["s"] - 1.0) < 1e-9


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6)), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=25))
def test_histogram_counts_sum_to_non_null_values(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    h = cl.histogram(df, "x", bins).collect()
    assert sum(r["n"] for r in h) == sum(v is not None for v in values)
