"""Raw extracts: every column is text, exactly as it left the source system.

Typing happens later, in staging, so that dirt stays visible and can be
counted by the quality checks instead of being lost at load time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from baobab.functions.text import safe_int

# Column layout of each raw extract. The next day's extracts (``*_maj``) have
# the same columns as their base table.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "clients_brut": ("id_client", "email", "prenom", "nom", "ville", "pays", "date_inscription", "telephone"),
    "produits": ("id_produit", "nom_produit", "categorie", "prix_unitaire", "cout_unitaire", "statut"),
    "commandes": ("id_commande", "id_client", "date_commande", "statut", "canal"),
    "lignes_commande": ("id_ligne", "id_commande", "id_produit", "quantite"),
    "paiements": ("id_paiement", "id_commande", "montant", "methode", "statut_paiement"),
}
NEXT_EXTRACT: dict[str, str] = {
    "clients_brut": "clients_maj",
    "produits": "produits_maj",
    "commandes": "commandes_maj",
    "lignes_commande": "lignes_maj",
    "paiements": "paiements_maj",
}
for _base, _next in NEXT_EXTRACT.items():
    RAW_COLUMNS[_next] = RAW_COLUMNS[_base]

BASE_TABLES: tuple[str, ...] = tuple(NEXT_EXTRACT)
ALL_TABLES: tuple[str, ...] = BASE_TABLES + tuple(NEXT_EXTRACT.values())


def raw_schema(columns: Iterable[str]) -> StructType:
    """An all-text schema: nothing is ever inferred from raw data."""
    return StructType([StructField(c, StringType(), True) for c in columns])


class RawSource:
    """The raw extracts of one load, stored as ``<root>/<table>.<fmt>``.

    ``table(name)`` returns the extract with its declared columns, all cast to
    text, so downstream code sees the same shape whatever the file format.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        """The extract with its declared columns only."""
        if self.fmt == "csv":
            return read_raw_csv(self.spark, self.path(name), RAW_COLUMNS.get(name))
        return declared_columns(self.whole_table(name), name)

    def whole_table(self, name: str) -> DataFrame:
        """The extract with every column that its file has."""
        if self.fmt == "csv":
            return read_raw_csv(self.spark, self.path(name))
        df = self.spark.read.format(self.fmt).load(self.path(name))
        return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])

    def names(self) -> list[str]:
        """Names of all the extracts in the folder, whatever they are."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder)
        names = (f.getPath().getName() for f in files)
        return sorted(n.removesuffix(f".{self.fmt}") for n in names if n.endswith(f".{self.fmt}") and not n.startswith((".", "_")))


def declared_columns(df: DataFrame, name: str) -> DataFrame:
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in RAW_COLUMNS.get(name, df.columns)])


class CombinedExtracts:
    """The base extract and the next one, read as one.

    With ``replace`` a row of the base extract counts only if the next one has
    none with its id, which gives the newest state of everything received.
    Without it all rows of both count.
    """

    def __init__(self, source: RawSource, replace: bool = True):
        self.source = source
        self.replace = replace

    def table(self, name: str) -> DataFrame:
        old, new = self.source.table(name), self.source.table(NEXT_EXTRACT[name])
        if self.replace:
            key = RAW_COLUMNS[name][0]
            sent_again = new.select(safe_int(key).alias("_sent_again")).where("_sent_again is not null").distinct()
            old = old.join(sent_again, safe_int(old[key]) == sent_again["_sent_again"], "left_anti")
        return new.unionByName(old)


def read_raw_csv(spark: SparkSession, path: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read a CSV extract with a header, every column as text.

    With known ``columns`` the header is checked against them (a renamed or
    moved column fails the read instead of shifting data). Empty cells come
    back as ``''`` rather than NULL, and ``'nan'`` stays plain text.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
    )
    if columns is not None:
        df = reader.schema(raw_schema(columns)).option("enforceSchema", False).csv(path)
    else:
        df = reader.csv(path)
        df = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    return df.fillna("")


def land_extracts(
    spark: SparkSession,
    source: RawSource,
    warehouse,
    tables: Iterable[str] = ALL_TABLES,
) -> DataFrame:
    """Land each extract, with all its columns, as a text table named after its file and report rows landed.

    Each table is replaced whole (a new committed version), and its rows are
    counted while the write runs through ``DataFrame.observe``, so the data is
    scanned once. Re-running lands the same tables.
    """
    from pyspark.sql import Observation

    report = []
    for name in tables:
        obs = Observation(f"land_{name}")
        df = source.whole_table(name).observe(obs, F.count(F.lit(1)).alias("rows"))
        warehouse.write(df, name)
        report.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(report, "table_name string, nb_lignes bigint")
