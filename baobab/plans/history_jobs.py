"""History and incremental jobs on the next day's extracts.

* Snapshots keep type-2 history of the catalogue (price, cost, status) and of
  customers (city, country).
* Incremental loads refresh both facts from the next extract: they reload a
  three-day lookback window and upsert by key, rewriting only the order
  months they touch.

Every job writes through a ``Warehouse``: a new table version or a partition
overwrite from content staged beforehand, so a table is never overwritten
while it is being read, and a rerun after a stop yields the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.operators.history import (
    DuplicateKeyError,
    assert_unique_keys,
    lookback_cutoff,
    lookback_filter,
    scd2_snapshot,
    upsert,
    version_changes,
)
from baobab.operators.metrics import pct_half_up
from baobab.plans import staging
from baobab.plans.contracts import contract
from baobab.plans.marts import Marts
from baobab.plans.model import (
    StoreModel,
    build_fact_payments,
    build_fact_sales,
    official_sales,
    resolved_orders,
)
from baobab.plans.star import MONTH_PARTITION, check_and_publish_fact, with_month_partition
from baobab.sources.raw import RawSource
from baobab.sources.warehouse import SchemaDriftError, Warehouse, schema_differences

# Default snapshot times: the base extract (run 1) and the next one (run 2).
FIRST_RUN = dt.datetime(2026, 1, 1, 6, 0, 0)
SECOND_RUN = dt.datetime(2026, 1, 2, 6, 0, 0)
LOOKBACK_DAYS = 3

PRODUCT_CHECKED = ("prix_unitaire", "cout_unitaire", "statut")
CUSTOMER_CHECKED = ("ville", "pays")
PRODUCT_COLUMNS = ("id_produit", "nom_produit", "categorie", "prix_unitaire", "cout_unitaire", "statut")
CUSTOMER_COLUMNS = ("id_client", "email", "prenom", "nom", "nom_complet", "ville", "pays", "date_inscription", "telephone")


# -- snapshots ---------------------------------------------------------------

def take_snapshot(warehouse: Warehouse, table: str, batch: DataFrame, key: str, checked, as_of: dt.datetime) -> DataFrame:
    """Apply one snapshot run to the stored history and commit the new version.

    A history that already has changes of ``as_of`` or later is left as it is,
    so running a snapshot again changes nothing.
    """
    history = warehouse.read(table) if warehouse.exists(table) else None
    if history is not None:
        latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("t")).select((F.col("t") >= F.lit(as_of)).alias("done")).first()
        if latest.done:
            return history
    return warehouse.write(scd2_snapshot(history, batch, key, checked, as_of), table)


def product_batch(source: RawSource, table: str) -> DataFrame:
    return staging.stage_products_from(source.table(table)).select(*PRODUCT_COLUMNS)


def customer_batch(source: RawSource, table: str) -> DataFrame:
    return staging.stage_customers_from(source.table(table)).select(*CUSTOMER_COLUMNS)


def snapshot_products(spark, source_dir: str, warehouse: Warehouse | None = None, t1: dt.datetime = FIRST_RUN, t2: dt.datetime = SECOND_RUN) -> DataFrame:
    """Type-2 history of the catalogue after the base (t1) and next (t2) extracts."""
    wh = warehouse or Warehouse.scratch(spark, "snapshots")
    src = RawSource(spark, source_dir)
    take_snapshot(wh, "snap_produits", product_batch(src, "produits"), "id_produit", PRODUCT_CHECKED, t1)
    return take_snapshot(wh, "snap_produits", product_batch(src, "produits_maj"), "id_produit", PRODUCT_CHECKED, t2)


def snapshot_customers(spark, source_dir: str, warehouse: Warehouse | None = None, t1: dt.datetime = FIRST_RUN, t2: dt.datetime = SECOND_RUN) -> DataFrame:
    """Type-2 history of customers (city, country) after the base and next extracts."""
    wh = warehouse or Warehouse.scratch(spark, "snapshots")
    src = RawSource(spark, source_dir)
    take_snapshot(wh, "snap_clients", customer_batch(src, "clients_brut"), "id_client", CUSTOMER_CHECKED, t1)
    return take_snapshot(wh, "snap_clients", customer_batch(src, "clients_maj"), "id_client", CUSTOMER_CHECKED, t2)


def snapshot_summary(name: str, history: DataFrame) -> DataFrame:
    return history.agg(
        F.count_distinct("id_produit" if "id_produit" in history.columns else "id_client").cast("long").alias("nb_cles"),
        F.count(F.lit(1)).cast("long").alias("nb_versions"),
        F.count_if(F.col("valid_to").isNull()).cast("long").alias("nb_ouvertes"),
        F.count_if(F.col("valid_to").isNotNull()).cast("long").alias("nb_fermees"),
    ).select(F.lit(name).alias("snapshot"), "*")


def snapshot_run(spark, source_dir: str, warehouse: Warehouse | None = None, now: dt.datetime | None = None, as_of: dt.datetime = SECOND_RUN) -> DataFrame:
    """Daily history job: freshness first, then both snapshots at ``as_of``; versions per table.

    The freshness grade is logged in ``fraicheur_commandes`` and never stops
    the run.
    """
    from baobab.plans.quality_suite import order_freshness

    wh = warehouse or Warehouse.scratch(spark, "snapshot-run")
    wh.write(order_freshness(spark, source_dir, now=now or FIRST_RUN), "fraicheur_commandes")
    p = snapshot_products(spark, source_dir, wh, t2=as_of)
    c = snapshot_customers(spark, source_dir, wh, t2=as_of)
    return snapshot_summary("snap_produits", p).unionByName(snapshot_summary("snap_clients", c))


def customer_moves(spark, source_dir: str) -> DataFrame:
    """Customers whose city or country changed between extracts, before and after."""
    pairs = version_changes(snapshot_customers(spark, source_dir), "id_client")
    return pairs.select(
        F.col("before_id_client").alias("id_client"),
        F.col("changed_at").alias("date_changement"),
        F.col("before_ville").alias("ville_avant"),
        F.col("before_pays").alias("pays_avant"),
        F.col("after_ville").alias("ville_apres"),
        F.col("after_pays").alias("pays_apres"),
    )


def product_price_changes(spark, source_dir: str) -> DataFrame:
    """Catalogue changes of price, cost or status between extracts, with the price change in percent."""
    pairs = version_changes(snapshot_products(spark, source_dir), "id_produit")
    out = pairs.select(
        F.col("before_id_produit").alias("id_produit"),
        F.col("changed_at").alias("date_changement"),
        F.col("before_prix_unitaire").alias("prix_avant"),
        F.col("after_prix_unitaire").alias("prix_apres"),
        F.col("before_cout_unitaire").alias("cout_avant"),
        F.col("after_cout_unitaire").alias("cout_apres"),
        F.col("before_statut").alias("statut_avant"),
        F.col("after_statut").alias("statut_apres"),
    )
    return out.withColumn("_delta", F.col("prix_apres") - F.col("prix_avant")).select(
        *out.columns, pct_half_up("_delta", "prix_avant", 1).alias("variation_prix_pct")
    )


def revenue_by_country_as_of(spark, source_dir: str, as_of: dt.datetime = SECOND_RUN) -> DataFrame:
    """Official revenue per country, taking each customer's country valid at ``as_of``.

    The history is first cut to the versions valid at ``as_of`` (at most one
    per customer), so the join to sales is many-to-one.
    """
    ts = F.lit(as_of).cast("timestamp_ntz")
    hist = snapshot_customers(spark, source_dir)
    valid = hist.where((F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))).select("id_client", "pays")
    sales = StoreModel(spark, source_dir).ventes_officielles.join(valid, on="id_client", how="left")
    return sales.groupBy("pays").agg(
        F.sum("montant_ligne").cast("long").alias("ca_officiel"),
        F.count_distinct("id_client").cast("long").alias("nb_clients"),
    )


# -- incremental fact loads --------------------------------------------------

NEXT_TABLES = {"lignes_commande": "lignes_maj", "commandes": "commandes_maj", "produits": "produits_maj", "paiements": "paiements_maj"}


def next_sales_batch(spark, source_dir: str) -> DataFrame:
    """Sales fact rules over the next extract; the identity map still comes from the base customers."""
    m = StoreModel(spark, source_dir, tables=NEXT_TABLES)
    return m.fait_ventes


def next_payments_batch(spark, source_dir: str) -> DataFrame:
    """Payment fact rules over the next extract, retries ranked within the batch."""
    m = StoreModel(spark, source_dir, tables=NEXT_TABLES)
    return m.fait_paiements


def _check_existing(warehouse: Warehouse, table: str) -> None:
    existing = warehouse.schema(table)
    if existing is not None:
        cols = type(existing)([f for f in existing.fields if f.name != MONTH_PARTITION])
        drift = schema_differences(contract(table), cols)
        if drift:
            raise SchemaDriftError(f"{table}: existing table differs from its contract: {drift}")


def incremental_refresh(
    warehouse: Warehouse,
    table: str,
    key: str,
    batch: DataFrame,
    run_id: str = "next",
    full_refresh: bool = False,
    lookback_days: int = LOOKBACK_DAYS,
    reject_duplicate_keys: bool = False,
) -> DataFrame:
    """Upsert the lookback window of ``batch`` into fact ``table``; return the refreshed fact.

    1. Cutoff = the table's latest order time minus ``lookback_days``; batch
       rows strictly after it are kept (all of them when the table is empty).
    2. The months touched are those of the kept rows and the old months of
       their keys. Their new content is staged as its own table under
       ``run_id``, which cuts the lineage to the fact before any write.
    3. Only those month partitions of the fact are replaced.

    If an earlier load was stopped after staging, its staged months are put in
    place first, and then this batch is loaded like any other. Partition overwrites cannot empty a month; when the last row of a
    month has moved away, the fact is written as a new version without it.
    ``full_refresh`` upserts the whole batch with no lookback and writes the
    table as a new version.

    A batch that repeats a key with different content is loaded as it is
    (both rows replace the old one) and logged; ``reject_duplicate_keys``
    makes it fail instead.
    """

    def check_keys(df: DataFrame) -> None:
        try:
            assert_unique_keys(df, [key])
        except DuplicateKeyError as exc:
            if reject_duplicate_keys:
                raise
            logging.getLogger(__name__).warning("%s: %s", table, exc)

    _check_existing(warehouse, table)
    batch = batch.select(*[f.name for f in contract(table).fields])
    target = warehouse.read(table).drop(MONTH_PARTITION) if warehouse.exists(table) else None
    if full_refresh or target is None:
        check_keys(batch)
        merged = batch if target is None else upsert(target, batch, [key])
        return warehouse.write(with_month_partition(merged), table, partition_by=[MONTH_PARTITION], contract=None).drop(MONTH_PARTITION)

    progress = f"_run_{table}"
    stopped = warehouse.read(progress).first() if warehouse.exists(progress) else None
    if stopped and stopped.state == "staged":
        target = _replace_months(warehouse, table, stopped.run_id)
    cutoff = lookback_cutoff(target, "date_commande_chargement", lookback_days)
    kept = lookback_filter(batch, cutoff, "date_commande_chargement")
    kept = warehouse.write(kept, f"_batch_{table}_{run_id}")
    check_keys(kept)
    t = with_month_partition(target)
    k = with_month_partition(kept)
    old_months = t.join(k.select(key), on=key, how="left_semi").select(MONTH_PARTITION)
    months = warehouse.write(k.select(MONTH_PARTITION).unionByName(old_months).distinct(), f"_months_{table}_{run_id}")
    warehouse.write(upsert(_in_months(t, months), k, [key]), f"_stage_{table}_{run_id}")
    warehouse.write(_run_state(warehouse, run_id, "staged"), progress)
    return _replace_months(warehouse, table, run_id)


def _replace_months(warehouse: Warehouse, table: str, run_id: str) -> DataFrame:
    """Put the months staged by ``run_id`` in place of those in the fact; return the fact."""
    staged, months = warehouse.read(f"_stage_{table}_{run_id}"), warehouse.read(f"_months_{table}_{run_id}")
    if _in_months(months, staged.select(MONTH_PARTITION).distinct(), "left_anti").isEmpty():
        warehouse.overwrite_partitions(staged, table, [MONTH_PARTITION])
    else:
        untouched = _in_months(warehouse.read(table), months, "left_anti")
        warehouse.write(untouched.unionByName(staged), table, partition_by=[MONTH_PARTITION], contract=None)
    warehouse.write(_run_state(warehouse, run_id, "loaded"), f"_run_{table}")
    return warehouse.read(table).drop(MONTH_PARTITION)


def _run_state(warehouse: Warehouse, run_id: str, state: str) -> DataFrame:
    return warehouse.spark.range(1).select(F.lit(run_id).alias("run_id"), F.lit(state).alias("state"))


def _in_months(rows: DataFrame, months: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` of the listed months, or of all others with ``how="left_anti"``; a missing month counts as one."""
    listed = F.broadcast(months.select(F.col(MONTH_PARTITION).alias("_listed")))
    return rows.join(listed, rows[MONTH_PARTITION].eqNullSafe(F.col("_listed")), how)


def _base_fact(spark, source_dir, warehouse: Warehouse, table: str) -> None:
    if warehouse.exists(table):
        return
    m = StoreModel(spark, source_dir)
    fact = m.fait_ventes if table == "fait_ventes" else m.fait_paiements
    check_and_publish_fact(warehouse, fact, table)


def incremental_sales_load(spark, source_dir: str, warehouse: Warehouse | None = None, full_refresh: bool = False, run_id: str = "next") -> DataFrame:
    """Refresh the sales fact from the next extract: three-day lookback, upsert by line id."""
    wh = warehouse or Warehouse.scratch(spark, "incremental-sales")
    _base_fact(spark, source_dir, wh, "fait_ventes")
    return incremental_refresh(wh, "fait_ventes", "id_ligne", next_sales_batch(spark, source_dir), run_id, full_refresh)


def incremental_payments_load(spark, source_dir: str, warehouse: Warehouse | None = None, full_refresh: bool = False, run_id: str = "next") -> DataFrame:
    """Refresh the payment fact from the next extract: three-day lookback, upsert by payment id."""
    wh = warehouse or Warehouse.scratch(spark, "incremental-payments")
    _base_fact(spark, source_dir, wh, "fait_paiements")
    return incremental_refresh(wh, "fait_paiements", "id_paiement", next_payments_batch(spark, source_dir), run_id, full_refresh)


def lookback_missed_changes(spark, source_dir: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Orders of the next extract that the lookback will not load although they are new or changed."""
    target = StoreModel(spark, source_dir).fait_ventes
    # Without loaded orders there is no cutoff: the next load takes everything and misses nothing.
    cutoff = lookback_cutoff(target, "date_commande_chargement", lookback_days)
    nxt = staging.stage_orders_from(RawSource(spark, source_dir).table("commandes_maj")).distinct()
    nxt = nxt.select("id_commande", "date_commande", F.col("statut").alias("statut_nouveau"))
    missed = F.lit(False) if cutoff is None else F.col("date_commande").isNull() | (F.col("date_commande") <= F.lit(cutoff).cast("timestamp_ntz"))
    nxt = nxt.where(missed)
    in_target = target.groupBy("id_commande").agg(F.min("statut").alias("statut_cible"), F.lit(True).alias("_present"))
    j = nxt.join(in_target, on="id_commande", how="left")
    raison = F.when(F.col("_present").isNull(), "nouvelle").when(~F.col("statut_cible").eqNullSafe(F.col("statut_nouveau")), "statut_modifie")
    return j.withColumn("raison", raison).where(F.col("raison").isNotNull()).select(
        "id_commande", "date_commande", "statut_cible", "statut_nouveau", "raison"
    )


def segment_migration(spark, source_dir: str, warehouse: Warehouse | None = None, run_id: str = "next") -> DataFrame:
    """Customers whose segment changed once the next extract was loaded, with both labels.

    The segments before come from the base sales fact; the segments after
    come from the same rules over the sales fact refreshed by the incremental
    load (three-day lookback, upsert by line), so "today" moves with the new
    orders. A customer labelled on one side only appears with NULL on the
    other. Both sides hold one row per customer, so they meet in one
    shuffle join on the customer id.
    """
    before = Marts(StoreModel(spark, source_dir)).customer_labels().withColumnRenamed("label", "label_avant")
    refreshed = incremental_sales_load(spark, source_dir, warehouse, run_id=run_id)
    after_model = StoreModel(spark, source_dir).with_layer("fait_ventes", refreshed)
    after = Marts(after_model).customer_labels().withColumnRenamed("label", "label_apres")
    return (
        before.join(after, on="id_client", how="full")
        .where(~F.col("label_avant").eqNullSafe(F.col("label_apres")))
        .select("id_client", "label_avant", "label_apres")
    )
