"""Vault history, drift audit and repair, graph refresh, and loads that were stopped or come on a third day."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from baobab.plans import drift, history_jobs
from baobab.plans.star import MONTH_PARTITION, publish_fact
from baobab.plans.vault_model import Vault
from baobab.sources.raw import CombinedExtracts, RawSource
from baobab.sources.warehouse import Warehouse
from tests.test_history import _sales


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def files_of(folder):
    return {os.path.join(path, f): os.path.getmtime(os.path.join(path, f)) for path, _, files in os.walk(folder) for f in files}


def test_drift_of_single_lines(spark):
    day = dt.date(2025, 3, 1)
    loaded = _sales(spark, (1, day, 1), (2, day, 2), (3, day, 3), (None, day, 4))
    rebuilt = _sales(spark, (1, day, 1), (2, dt.date(2025, 4, 1), 5), (4, day, 6))
    found = {r.id_ligne: (r.ecart, r.colonnes) for r in drift.drifted_lines(loaded, rebuilt).collect()}
    assert found == {2: ("differente", ["date_commande_chargement", "jour_commande", "quantite"]), 3: ("en_trop", []), 4: ("absente", [])}
    months = {r.mois: (r.nb_ajoutees, r.nb_retirees, r.nb_modifiees) for r in drift.changed_months(loaded, rebuilt).collect()}
    assert months == {day: (1, 2, 0), dt.date(2025, 4, 1): (1, 0, 0)}
    assert drift.drifted_lines(loaded, loaded).isEmpty() and drift.changed_months(loaded, loaded).isEmpty()


def test_repair_leaves_no_drift(spark, sf0001):
    wh = Warehouse.scratch(spark, "test-repair")
    drifted = drift.incremental_drift_audit(spark, sf0001, wh)
    before = {r.id_ligne: r for r in wh.read("fait_ventes").collect()}
    after = {r.id_ligne: r for r in wh.read(drift.REBUILT).collect()}
    assert {r.id_ligne for r in drifted.collect()} == {i for i in before.keys() | after.keys() if before.get(i) != after.get(i)} - {None}
    assert drift.sales_fact_repair(spark, sf0001, wh).count() > 0
    assert drift.incremental_drift_audit(spark, sf0001, wh).isEmpty()
    assert drift.sales_fact_repair(spark, sf0001, wh).isEmpty()


def test_newest_extracts_replace_rows_by_id(spark, sf0001):
    source = RawSource(spark, sf0001)
    newest = {r.id_produit: r for r in source.table("produits").collect()} | {r.id_produit: r for r in source.table("produits_maj").collect()}
    assert rows_of(CombinedExtracts(source).table("produits")) == sorted(map(tuple, newest.values()), key=str)


def test_a_stopped_load_does_not_swallow_the_next_one(spark, monkeypatch):
    wh, day = Warehouse.scratch(spark, "test-stopped"), dt.date
    publish_fact(wh, _sales(spark, (1, day(2025, 2, 1), 1)), "fait_ventes")
    load = lambda batch: history_jobs.incremental_refresh(wh, "fait_ventes", "id_ligne", batch)
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "overwrite_partitions", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            load(_sales(spark, (2, day(2025, 2, 2), 1)))
    assert wh.read("fait_ventes").drop(MONTH_PARTITION).count() == 1
    assert {r.id_ligne for r in load(_sales(spark, (3, day(2025, 2, 3), 1))).collect()} == {1, 2, 3}


def test_snapshots_record_a_third_day(spark, sf0001, tmp_path):
    wh = Warehouse.scratch(spark, "test-third-day")
    history_jobs.snapshot_products(spark, sf0001, wh)
    for name in ("produits", "produits_maj"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.withColumn("prix_unitaire", F.lit("77") if name == "produits_maj" else F.col("prix_unitaire")).write.parquet(f"{tmp_path}/{name}.parquet")
    third = dt.datetime(2026, 1, 3, 6)
    history = history_jobs.snapshot_products(spark, str(tmp_path), wh, t2=third)
    n = spark.read.parquet(f"{sf0001}/produits_maj.parquet").count()
    assert history.where((F.col("valid_from") == third) & (F.col("prix_unitaire") == 77)).count() == n
