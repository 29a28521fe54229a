"""Type-2 history and upserts against brute-force expectations on small rows."""

import datetime as dt
from baobab.plans import history_jobs
from baobab.sources.warehouse import Warehouse

T1 = dt.datetime(2026, 1, 1, 6)
T2 = dt.datetime(2026, 1, 2, 6)
SCHEMA = "k long, price long, name string"


def test_snapshot_run_has_one_open_version_per_key(spark, sf0001):
    out = {r.snapshot: r for r in history_jobs.snapshot_run(spark, sf0001).collect()}
    for r in out.values():
        assert r.nb_ouvertes == r.nb_cles and r.nb_versions == r.nb_ouvertes + r.nb_fermees


def test_incremental_payments_full_refresh_loads_whole_batch(spark, sf0001):
    wh = Warehouse.scratch(spark, "test-incremental-pay")
    normal = history_jobs.incremental_payments_load(spark, sf0001, wh).count()
    full = history_jobs.incremental_payments_load(spark, sf0001, wh, full_refresh=True).count()
    assert full >= normal


def test_schema_drift_is_rejected(spark):
    import pytest
    from pyspark.sql import functions as F

    from baobab.plans.star import check_and_publish_fact
    from baobab.sources.warehouse import SchemaDriftError

    wh = Warehouse.scratch(spark, "test-drift")
    bad = spark.range(1).select(F.col("id").alias("id_ligne"))
    with pytest.raises(SchemaDriftError):
        check_and_publish_fact(wh, bad, "fait_ventes")


def _brute_force_labels(fact, customers):
    """Customer segments computed row by row in pandas from a collected sales fact."""
    official = fact[fact.statut.notna() & ~fact.statut.isin(["annulee", "retournee"])]
    per = official.groupby("id_client").agg(nb_commandes=("id_commande", "nunique"), ca_total=("montant_ligne", "sum"))
    days = official[official.jour_commande.notna()]
    last = days.groupby("id_client").jour_commande.max().to_dict()
    today = max(last.values())
    signup = dict(zip(customers.id_client, customers.date_inscription))
    out = {}
    for cid, r in per.iterrows():
        if cid not in signup:
            continue
        idle = (today - last[cid]).days if cid in last else None
        tenure = None if signup[cid] is None else (today - signup[cid]).days
        if cid == -1:
            out[cid] = "ClientNonIdentifie"
        elif r.ca_total >= 500_000 and r.nb_commandes >= 8:
            out[cid] = "ClientVIP"
        elif r.ca_total >= 300_000 and idle is not None and idle > 365:
            out[cid] = "ClientARisque"
        elif tenure is not None and tenure <= 180 and r.nb_commandes <= 2:
            out[cid] = "NouveauClient"
        else:
            out[cid] = "ClientStandard"
    return out


def test_segment_migration_equals_brute_force(spark, sf0001):
    from baobab.plans.model import StoreModel

    wh = Warehouse.scratch(spark, "test-migration")
    got = {r.id_client: (r.label_avant, r.label_apres) for r in history_jobs.segment_migration(spark, sf0001, wh).collect()}
    m = StoreModel(spark, sf0001)
    customers = m.dim_clients.select("id_client", "date_inscription").toPandas()
    cols = ["id_client", "id_commande", "statut", "montant_ligne", "jour_commande"]
    before = _brute_force_labels(m.fait_ventes.select(*cols).toPandas(), customers)
    after = _brute_force_labels(wh.read("fait_ventes").select(*cols).toPandas(), customers)
    expected = {
        cid: (before.get(cid), after.get(cid))
        for cid in set(before) | set(after)
        if before.get(cid) != after.get(cid)
    }
    assert got == expected
    assert expected, "the next extract moves at least one customer"


def _sales(spark, *lines):
    """Fact rows (line id, order day, quantity); other columns stay null."""
    from pyspark.sql.types import StructField, StructType

    from baobab.plans.contracts import contract

    schema = StructType([StructField(f.name, f.dataType) for f in contract("fait_ventes").fields])
    rows = []
    for line, day, quantity in lines:
        known = {"id_ligne": line, "quantite": quantity, "jour_commande": day, "date_commande_chargement": dt.datetime.combine(day, dt.time(9))}
        rows.append(tuple(known.get(f.name) for f in schema.fields))
    return spark.createDataFrame(rows, schema)


def test_two_days_on_one_warehouse_and_a_month_that_empties(spark):
    wh = Warehouse.scratch(spark, "test-two-days")
    day = dt.date
    load = lambda batch: {(r.id_ligne, r.jour_commande, r.quantite) for r in history_jobs.incremental_refresh(wh, "fait_ventes", "id_ligne", batch).collect()}
    load(_sales(spark, (1, day(2025, 1, 31), 1), (2, day(2025, 2, 1), 1)))
    first = load(_sales(spark, (1, day(2025, 2, 1), 1), (3, day(2025, 2, 2), 1)))
    assert first == {(1, day(2025, 2, 1), 1), (2, day(2025, 2, 1), 1), (3, day(2025, 2, 2), 1)}
    second = _sales(spark, (4, day(2025, 2, 3), 1), (3, day(2025, 2, 2), 5))
    assert load(second) == {(1, day(2025, 2, 1), 1), (2, day(2025, 2, 1), 1), (3, day(2025, 2, 2), 5), (4, day(2025, 2, 3), 1)}
    assert load(second) == load(second)


def test_snapshots_can_run_again(spark, sf0001):
    wh = Warehouse.scratch(spark, "test-snapshots-again")
    once = sorted(map(tuple, history_jobs.snapshot_products(spark, sf0001, wh).collect()), key=str)
    assert sorted(map(tuple, history_jobs.snapshot_products(spark, sf0001, wh).collect()), key=str) == once
