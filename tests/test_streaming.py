"""Streaming jobs on small made-up feeds, checked against the batch rules."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from baobab.sources.change_log import ChangeLog
from baobab.sources.raw import RAW_COLUMNS, raw_schema
from baobab.sources.warehouse import Warehouse, storage_root
from baobab.streaming.balances import open_balances
from baobab.streaming.payments import run_payment_flags_stream
from baobab.streaming.sales import DAILY, daily_revenue, run_sales_fact_stream, sales_fact


def _root(spark):
    return f"{storage_root(spark)}/test-stream-{uuid.uuid4().hex[:8]}"


def _drop(spark, path, table, rows):
    spark.createDataFrame(rows, raw_schema(RAW_COLUMNS[table])).coalesce(1).write.mode("errorifexists").parquet(path)


def test_sales_stream_applies_late_orders_and_retractions(spark):
    root = _root(spark)
    # Made-up orders and lines: line 3 arrives before its order 30; order 10
    # is cancelled in the second arrival; line 2 is sent twice identically.
    _drop(spark, f"{root}/o/part=1", "commandes", [("10", "5", "2025-12-01 10:00:00", "livree", "site_web"), ("20", "5", "2025-12-02 10:00:00", "livree", "site_web")])
    _drop(spark, f"{root}/l/part=1", "lignes_commande", [("1", "10", "7", "2"), ("2", "20", "7", "1"), ("2", "20", "7", "1"), ("3", "30", "7", "4")])
    products = spark.createDataFrame([(7, 100, 60)], "id_produit bigint, prix_unitaire bigint, cout_unitaire bigint")
    id_map = spark.createDataFrame([(5, 5)], "id_client bigint, id_client_valide bigint")
    wh = Warehouse(spark, f"{root}/wh")
    run_sales_fact_stream(spark, f"{root}/o", f"{root}/l", products, id_map, wh, f"{root}/ck")
    first = {r.id_ligne: r for r in sales_fact(wh).collect()}
    assert sorted(first) == [1, 2]
    assert {r.jour_commande: r.ca_officiel for r in daily_revenue(wh).collect()} == {dt.date(2025, 12, 1): 200, dt.date(2025, 12, 2): 100}

    _drop(spark, f"{root}/o/part=2", "commandes", [("10", "5", "2025-12-01 10:00:00", "annulee", "site_web"), ("30", "5", "2025-12-03 10:00:00", "livree", "site_web")])
    run_sales_fact_stream(spark, f"{root}/o", f"{root}/l", products, id_map, wh, f"{root}/ck")
    fact = {r.id_ligne: r for r in sales_fact(wh).collect()}
    assert sorted(fact) == [1, 2, 3]
    assert fact[1].statut == "annulee" and fact[3].montant_ligne == 400
    daily = {r.jour_commande: (r.ca_officiel, r.nb_commandes_officiel, r.nb_lignes) for r in daily_revenue(wh).collect()}
    assert daily == {dt.date(2025, 12, 2): (100, 1, 1), dt.date(2025, 12, 3): (400, 1, 1)}

    # A restart with nothing new changes nothing.
    run_sales_fact_stream(spark, f"{root}/o", f"{root}/l", products, id_map, wh, f"{root}/ck")
    assert sorted(map(tuple, sales_fact(wh).collect()), key=str) == sorted(map(tuple, fact.values()), key=str)


def test_payment_flags_take_a_late_lower_success_as_first(spark):
    root = _root(spark)
    # Made-up attempts: order 1 fails then succeeds twice; order 2's success
    # with a lower id arrives later; NULL ids are left out.
    _drop(spark, f"{root}/p/part=1", "paiements", [
        ("10", "1", "500", "mobile_money", "echoue"), ("11", "1", "500", "mobile_money", "reussi"),
        ("12", "1", "500", "mobile_money", "reussi"), ("12", "1", "500", "mobile_money", "reussi"),
        ("25", "2", "900", "carte_bancaire", "reussi"), ("", "2", "1", "x", "reussi"),
    ])
    wh = Warehouse(spark, f"{root}/wh")
    run_payment_flags_stream(spark, f"{root}/p", wh, f"{root}/ck")
    _drop(spark, f"{root}/p/part=2", "paiements", [("20", "2", "800", "carte_bancaire", "reussi")])
    out = {r.id_commande: r for r in run_payment_flags_stream(spark, f"{root}/p", wh, f"{root}/ck").collect()}
    assert (out[1].nb_tentatives, out[1].premier_succes, out[1].encaisse, out[1].nb_doublons, out[1].nb_echecs) == (3, 11, 500, 1, 1)
    assert (out[2].nb_tentatives, out[2].premier_succes, out[2].encaisse, out[2].nb_doublons, out[2].nb_echecs) == (2, 20, 800, 1, 0)


def test_a_replay_after_the_fact_was_written_retracts_the_old_day(spark, monkeypatch):
    import pytest

    root = _root(spark)
    # Made-up order that moves from one day to the next in the second arrival.
    _drop(spark, f"{root}/o/part=1", "commandes", [("10", "5", "2025-12-01 10:00:00", "livree", "site_web")])
    _drop(spark, f"{root}/l/part=1", "lignes_commande", [("1", "10", "7", "2")])
    products = spark.createDataFrame([(7, 100, 60)], "id_produit bigint, prix_unitaire bigint, cout_unitaire bigint")
    id_map = spark.createDataFrame([(5, 5)], "id_client bigint, id_client_valide bigint")
    wh = Warehouse(spark, f"{root}/wh")
    run = lambda checkpoint: run_sales_fact_stream(spark, f"{root}/o", f"{root}/l", products, id_map, wh, f"{root}/{checkpoint}")
    run("ck")
    _drop(spark, f"{root}/o/part=2", "commandes", [("10", "5", "2025-12-02 10:00:00", "livree", "site_web")])
    write = Warehouse.write

    def stop_before_daily(self, df, name, *args, **options):
        if name == DAILY:
            raise RuntimeError("stopped for the test")
        return write(self, df, name, *args, **options)

    monkeypatch.setattr(Warehouse, "write", stop_before_daily)
    with pytest.raises(Exception):
        run("ck")
    monkeypatch.setattr(Warehouse, "write", write)
    run("ck")
    daily = lambda: {r.jour_commande: r.ca_officiel for r in daily_revenue(wh).collect()}
    assert daily() == {dt.date(2025, 12, 2): 200}

    # A new checkpoint numbers its batches from 0 again; new files still count.
    _drop(spark, f"{root}/l/part=3", "lignes_commande", [("2", "10", "7", "1")])
    run("another")
    assert daily() == {dt.date(2025, 12, 2): 300}


def test_change_log_equals_a_table_that_is_rewritten(spark):
    import random

    rng, expected = random.Random(4), {}
    log = ChangeLog(Warehouse(spark, f"{_root(spark)}/log"), "t", ["k"], compact_after=3)
    assert log.read() is None
    for _ in range(8):
        change = {rng.choice([None, *range(6)]): [rng.randint(0, 9) for _ in range(rng.randint(1, 2))] for _ in range(3)}
        rows = spark.createDataFrame([(k, v) for k, values in change.items() for v in values], "k int, v int")
        assert log.add(rows).count() == sum(map(len, change.values()))
        if rng.random() < 0.4:
            log.add(rows)
        expected |= change
        assert sorted(map(tuple, log.read().collect()), key=str) == sorted(((k, v) for k, values in expected.items() for v in values), key=str)
    log.add(rows.limit(0))
    assert log.read().count() == sum(map(len, expected.values()))


def test_open_balances_whatever_arrives_first(spark):
    root = _root(spark)
    # Made-up data: order 1 is paid before it arrives, 2 is paid in part, 3 is paid and then cancelled, 4 was never sent.
    _drop(spark, f"{root}/p/part=1", "paiements", [(str(10 + i), str(i), amount, "mobile_money", "reussi") for i, amount in ((1, "200"), (2, "50"), (3, "100"), (4, "70"))])
    wh = Warehouse(spark, f"{root}/wh")
    balances = lambda: {r.id_commande: (r.statut, r.montant_du, r.encaisse, r.reste) for r in open_balances(wh).collect()}
    assert balances() == {}
    run_payment_flags_stream(spark, f"{root}/p", wh, f"{root}/ckp")
    assert balances() == {i: (None, 0, paid, -paid) for i, paid in ((1, 200), (2, 50), (3, 100), (4, 70))}

    order = lambda i, status: (str(i), "5", "2025-12-01 10:00:00", status, "site_web")
    _drop(spark, f"{root}/o/part=1", "commandes", [order(i, "livree") for i in (1, 2, 3)])
    _drop(spark, f"{root}/l/part=1", "lignes_commande", [("1", "1", "7", "2"), ("2", "2", "7", "1"), ("3", "3", "7", "1")])
    products = spark.createDataFrame([(7, 100, 60)], "id_produit bigint, prix_unitaire bigint, cout_unitaire bigint")
    id_map = spark.createDataFrame([(5, 5)], "id_client bigint, id_client_valide bigint")
    sell = lambda: run_sales_fact_stream(spark, f"{root}/o", f"{root}/l", products, id_map, wh, f"{root}/ck")
    sell()
    assert balances() == {2: ("livree", 100, 50, 50), 4: (None, 0, 70, -70)}
    # Order 3 is cancelled, and the line of order 2 moves to order 1.
    _drop(spark, f"{root}/o/part=2", "commandes", [order(3, "annulee")])
    _drop(spark, f"{root}/l/part=2", "lignes_commande", [("2", "1", "7", "1")])
    sell()
    assert balances() == {1: ("livree", 300, 200, 100), 2: ("livree", 0, 50, -50), 3: ("annulee", 0, 100, -100), 4: (None, 0, 70, -70)}


def test_a_log_moves_no_rows_before_its_second_change(spark):
    log = ChangeLog(Warehouse.scratch(spark, "test-first-change"), "t", ["id"], compact_after=4)
    rows = lambda *r: spark.createDataFrame(r, "id long, v string")
    log.add(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    assert "Exchange" not in log.read()._jdf.queryExecution().executedPlan().toString()
    found = lambda: sorted(r.v for r in log.read().collect())
    assert found() == ["a", "b", "c", "d"]
    log.add(rows((1, "e"), (3, "f")))
    assert found() == ["c", "d", "e", "f"]
    log.add(rows((3, "g"), (None, "h")))
    assert found() == ["c", "e", "g", "h"]
    log.add(rows((2, "i"), (2, "j")))
    log.add(rows((1, "k")))
    assert found() == ["g", "h", "i", "j", "k"]
