"""Landing raw CSV extracts as text tables."""

import os
import tempfile

import pytest

from baobab.sources.raw import RawSource, land_extracts, read_raw_csv
from baobab.sources.warehouse import Warehouse


def _csv(folder, name, text):
    path = os.path.join(folder, f"{name}.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_cells_stay_text_and_empty_cells_become_blank(spark):
    folder = tempfile.mkdtemp(prefix="baobab-landing-")
    # Made-up product rows: a grouped price, an empty category, 'nan', a repeated row.
    _csv(folder, "produits", "id_produit,nom_produit,categorie,prix_unitaire,cout_unitaire,statut\n"
         '1,"Pagne, bleu",,12 500 XOF,5100,ACTIF\n2,nan,Bijoux,007,,actif\n2,nan,Bijoux,007,,actif\n')
    df = read_raw_csv(spark, os.path.join(folder, "produits.csv"), ("id_produit", "nom_produit", "categorie", "prix_unitaire", "cout_unitaire", "statut"))
    rows = [tuple(r) for r in df.collect()]
    assert rows[0] == ("1", "Pagne, bleu", "", "12 500 XOF", "5100", "ACTIF")
    assert rows[1] == ("2", "nan", "Bijoux", "007", "", "actif") == rows[2]
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)


def test_moved_columns_fail_the_read(spark):
    folder = tempfile.mkdtemp(prefix="baobab-landing-")
    _csv(folder, "produits", "nom_produit,id_produit,categorie,prix_unitaire,cout_unitaire,statut\nA,1,c,1,1,actif\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, os.path.join(folder, "produits.csv"), ("id_produit", "nom_produit", "categorie", "prix_unitaire", "cout_unitaire", "statut")).collect()


def test_landing_replaces_tables_and_counts_rows(spark):
    folder = tempfile.mkdtemp(prefix="baobab-landing-")
    _csv(folder, "produits", "id_produit,nom_produit,categorie,prix_unitaire,cout_unitaire,statut\n1,A,c,1,1,actif\n1,A,c,1,1,actif\n")
    wh = Warehouse.scratch(spark, "test-landing")
    src = RawSource(spark, folder, fmt="csv")
    first = {r.table_name: r.nb_lignes for r in land_extracts(spark, src, wh, ["produits"]).collect()}
    again = {r.table_name: r.nb_lignes for r in land_extracts(spark, src, wh, ["produits"]).collect()}
    assert first == again == {"produits": 2}
    assert wh.read("produits").count() == 2


def test_landing_keeps_undeclared_columns(spark, tmp_path):
    from pyspark.sql import functions as F

    from baobab.sources.raw import RawSource, land_extracts
    from baobab.sources.warehouse import Warehouse

    spark.range(3).select(F.lit("x").alias("nouveau"), F.col("id").alias("id_ligne")).write.parquet(f"{tmp_path}/lignes_commande.parquet")
    wh = Warehouse.scratch(spark, "test-undeclared")
    land_extracts(spark, RawSource(spark, str(tmp_path)), wh, ["lignes_commande"])
    assert wh.read("lignes_commande").dtypes == [("nouveau", "string"), ("id_ligne", "string")]
