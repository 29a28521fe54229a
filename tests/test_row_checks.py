"""Rows with the checks they fail against the counts of the quality suite, retention, and misread prices."""

import pytest

from baobab.plans import customer_insights
from baobab.plans.row_checks import row_check_report
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("query", ["customer_retention", "misread_prices"])
def test_same_as_reference_sql(spark, sf001, odd_dir, query):
    for folder in (sf001, odd_dir):
        assert_same_rows(getattr(customer_insights, query)(spark, folder), folder, query)


def test_amounts_as_written(spark):
    texts = {"12 500 XOF": 12500, "12500xof": 12500, "1 250 XOF": 1250, " -7 ": -7, "12.5": None, "XOF": None, "": None, "XOF 12": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(customer_insights.written_amount("t")).collect()] == list(texts.values())
