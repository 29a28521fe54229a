"""Staging, dimensions and facts against the DuckDB reference SQL."""

import pytest

from baobab.plans import staging, star
from tests.oracle import assert_same_rows

CASES = {
    "stage_customers": staging.stage_customers,
    "stage_products": staging.stage_products,
    "stage_orders": staging.stage_orders,
    "stage_order_lines": staging.stage_order_lines,
    "stage_payments": staging.stage_payments,
    "customer_identity_map": staging.customer_identity_map,
    "dim_customers": star.dim_customers,
    "dim_products": star.dim_products,
    "dim_calendar": star.dim_calendar,
    "date_hierarchy": star.date_hierarchy,
    "fact_sales": star.fact_sales,
    "fact_payments": star.fact_payments,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf001, name):
    assert_same_rows(CASES[name](spark, sf001), sf001, name)


@pytest.mark.parametrize("name", ["stage_customers", "stage_payments", "fact_sales", "fact_payments", "customer_identity_map"])
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(CASES[name](spark, odd_dir), odd_dir, name)
