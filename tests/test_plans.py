"""Physical plan checks: JVM-side expressions, no unbounded products, pruned scans."""

import re

import pytest

from baobab.plans import marts, reports, staging, vault_model
from baobab.plans.model import StoreModel

QUERIES = {
    "revenue_by_country": reports.revenue_by_country,
    "kpi_cards": reports.kpi_cards,
    "sales_star_view": reports.sales_star_view,
    "customer_rfm": lambda spark, folder: marts.Marts(StoreModel(spark, folder)).rfm,
    "product_performance": lambda spark, folder: marts.Marts(StoreModel(spark, folder)).perf,
    "stage_payments": staging.stage_payments,
    "customer_identity_map": staging.customer_identity_map,
    "link_sale": vault_model.link_sale,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_udf_and_no_unbounded_product(spark, sf0001, name):
    plan = _plan(QUERIES[name](spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_only_one_row_sides_are_crossed(spark, sf0001):
    # customer_rfm crosses every customer with the one-row reference date only.
    plan = _plan(QUERIES["customer_rfm"](spark, sf0001))
    nested = re.findall(r"BroadcastNestedLoopJoin", plan)
    assert len(nested) <= 1


def test_fact_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(StoreModel(spark, sf0001).fait_ventes)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    lines_scan = [s for s in scans if "id_ligne" in s]
    assert lines_scan and all("telephone" not in s for s in scans)
    customer_scans = [s for s in scans if "email" in s]
    # The identity map needs ids and e-mails; only the survivor pick reads the rest.
    assert any("prenom" not in s for s in customer_scans)
