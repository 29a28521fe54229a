"""Declared schemas of the published dimensions and facts.

A write of one of these tables must carry exactly these column names and
types (order and nullability aside); see ``Warehouse.write(contract=...)``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


CONTRACTS_DDL = {
    "dim_clients": "id_client bigint, nom_complet string, ville string, pays string, date_inscription date",
    "dim_produits": "id_produit bigint, nom_produit string, categorie string, prix_unitaire bigint, cout_unitaire bigint, statut string",
    "dim_calendrier": "jour date, annee bigint, numero_mois bigint, nom_mois string, annee_mois string, numero_jour_semaine bigint, nom_jour string, est_weekend boolean",
    "fait_ventes": (
        "id_ligne bigint, id_commande bigint, id_client bigint, id_produit bigint, jour_commande date, "
        "date_commande_chargement timestamp_ntz, statut string, canal string, quantite bigint, "
        "montant_ligne bigint, cout_ligne bigint, marge_ligne bigint"
    ),
    "fait_paiements": (
        "id_paiement bigint, id_commande bigint, id_client bigint, jour_commande date, canal string, methode string, "
        "statut_paiement string, est_reussi bigint, vrai_reussi bigint, est_doublon bigint, montant bigint, "
        "date_commande_chargement timestamp_ntz"
    ),
}


def contract(table: str) -> StructType:
    return _schema(CONTRACTS_DDL[table])


# The flat decision table written back for dashboards.
DECISIONS_DDL = "entity_type string, entity_id bigint, label string"


def decisions_schema() -> StructType:
    return _schema(DECISIONS_DDL)
