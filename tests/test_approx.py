"""Approximate queries checked against exact answers computed here."""

import bisect

from pyspark.sql import functions as F

from baobab.plans import reports
from baobab.plans.model import StoreModel


def test_distinct_customer_estimates_within_five_percent(spark, sf001):
    est = {r.mois: (r.ca_officiel, r.nb_clients) for r in reports.approx_distinct_customers_by_month(spark, sf001).collect()}
    sales = StoreModel(spark, sf001).ventes_officielles
    exact = sales.groupBy(F.trunc("jour_commande", "month").alias("mois")).agg(
        F.sum("montant_ligne").alias("ca"), F.count_distinct("id_client").alias("n")
    ).collect()
    assert len(exact) == len(est)
    for r in exact:
        ca, n = est[r.mois]
        assert ca == r.ca
        assert abs(n - r.n) <= 0.05 * r.n, (r.mois, n, r.n)
