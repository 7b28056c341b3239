"""Products sold together: against SQL that lists all sets, and a small case worked out by hand."""

import os

import pytest

from taxlens.plans import baskets
from tests.conftest import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_a_count_of_all_sets(spark, sf001, folder):
    data = os.path.join(os.path.dirname(sf001), folder)
    got = check_against_sql(spark, data, baskets.products_sold_together(spark, data), baskets.PRODUCTS_SOLD_TOGETHER_SQL, ["codes", "n_codes", "n_receipts", "support", "lift"])
    assert got


def test_codes_of_three_receipts(spark):
    receipts = spark.createDataFrame([(["2710.0", "56.1"],), (["56.1", "2710.0", "702.0"],), (["56.1"],), (["9.0"],)], "codes array<string>")
    got = {r.codes: (r.n_codes, r.n_receipts, r.support, round(r.lift, 6)) for r in baskets.frequent_sets(receipts, 2).collect()}
    assert got == {"56.1+2710.0": (2, 2, 0.5, round(0.5 / (0.75 * 0.5), 6))}
    assert baskets.frequent_sets(receipts.limit(0)).count() == 0
