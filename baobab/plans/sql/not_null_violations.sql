, checks AS (
    SELECT 'stg_clients.id_client' AS verification, CAST(count(*) FILTER (WHERE id_client IS NULL) AS BIGINT) AS echecs FROM stg_clients
    UNION ALL SELECT 'stg_clients.email' AS verification, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS echecs FROM stg_clients
    UNION ALL SELECT 'stg_clients.date_inscription' AS verification, CAST(count(*) FILTER (WHERE date_inscription IS NULL) AS BIGINT) AS echecs FROM stg_clients
    UNION ALL SELECT 'stg_commandes.id_commande' AS verification, CAST(count(*) FILTER (WHERE id_commande IS NULL) AS BIGINT) AS echecs FROM stg_commandes
    UNION ALL SELECT 'stg_commandes.id_client' AS verification, CAST(count(*) FILTER (WHERE id_client IS NULL) AS BIGINT) AS echecs FROM stg_commandes
    UNION ALL SELECT 'stg_commandes.date_commande' AS verification, CAST(count(*) FILTER (WHERE date_commande IS NULL) AS BIGINT) AS echecs FROM stg_commandes
    UNION ALL SELECT 'stg_commandes.statut' AS verification, CAST(count(*) FILTER (WHERE statut IS NULL) AS BIGINT) AS echecs FROM stg_commandes
    UNION ALL SELECT 'stg_commandes.canal' AS verification, CAST(count(*) FILTER (WHERE canal IS NULL) AS BIGINT) AS echecs FROM stg_commandes
    UNION ALL SELECT 'stg_lignes_commandes.id_ligne' AS verification, CAST(count(*) FILTER (WHERE id_ligne IS NULL) AS BIGINT) AS echecs FROM stg_lignes_commandes
    UNION ALL SELECT 'stg_lignes_commandes.id_commande' AS verification, CAST(count(*) FILTER (WHERE id_commande IS NULL) AS BIGINT) AS echecs FROM stg_lignes_commandes
    UNION ALL SELECT 'stg_lignes_commandes.id_produit' AS verification, CAST(count(*) FILTER (WHERE id_produit IS NULL) AS BIGINT) AS echecs FROM stg_lignes_commandes
    UNION ALL SELECT 'stg_lignes_commandes.quantite' AS verification, CAST(count(*) FILTER (WHERE quantite IS NULL) AS BIGINT) AS echecs FROM stg_lignes_commandes
    UNION ALL SELECT 'stg_paiements.id_paiement' AS verification, CAST(count(*) FILTER (WHERE id_paiement IS NULL) AS BIGINT) AS echecs FROM stg_paiements
    UNION ALL SELECT 'stg_paiements.id_commande' AS verification, CAST(count(*) FILTER (WHERE id_commande IS NULL) AS BIGINT) AS echecs FROM stg_paiements
    UNION ALL SELECT 'stg_paiements.montant' AS verification, CAST(count(*) FILTER (WHERE montant IS NULL) AS BIGINT) AS echecs FROM stg_paiements
    UNION ALL SELECT 'stg_paiements.methode' AS verification, CAST(count(*) FILTER (WHERE methode IS NULL) AS BIGINT) AS echecs FROM stg_paiements
    UNION ALL SELECT 'stg_paiements.statut_paiement' AS verification, CAST(count(*) FILTER (WHERE statut_paiement IS NULL) AS BIGINT) AS echecs FROM stg_paiements
    UNION ALL SELECT 'stg_produits.id_produit' AS verification, CAST(count(*) FILTER (WHERE id_produit IS NULL) AS BIGINT) AS echecs FROM stg_produits
    UNION ALL SELECT 'stg_produits.prix_unitaire' AS verification, CAST(count(*) FILTER (WHERE prix_unitaire IS NULL) AS BIGINT) AS echecs FROM stg_produits
    UNION ALL SELECT 'stg_produits.cout_unitaire' AS verification, CAST(count(*) FILTER (WHERE cout_unitaire IS NULL) AS BIGINT) AS echecs FROM stg_produits
    UNION ALL SELECT 'dim_clients.id_client' AS verification, CAST(count(*) FILTER (WHERE id_client IS NULL) AS BIGINT) AS echecs FROM dim_clients
    UNION ALL SELECT 'dim_produits.id_produit' AS verification, CAST(count(*) FILTER (WHERE id_produit IS NULL) AS BIGINT) AS echecs FROM dim_produits
    UNION ALL SELECT 'dim_calendrier.jour' AS verification, CAST(count(*) FILTER (WHERE jour IS NULL) AS BIGINT) AS echecs FROM dim_calendrier
    UNION ALL SELECT 'fait_ventes.id_ligne' AS verification, CAST(count(*) FILTER (WHERE id_ligne IS NULL) AS BIGINT) AS echecs FROM fait_ventes
    UNION ALL SELECT 'fait_ventes.id_client' AS verification, CAST(count(*) FILTER (WHERE id_client IS NULL) AS BIGINT) AS echecs FROM fait_ventes
    UNION ALL SELECT 'fait_ventes.id_produit' AS verification, CAST(count(*) FILTER (WHERE id_produit IS NULL) AS BIGINT) AS echecs FROM fait_ventes
    UNION ALL SELECT 'fait_ventes.jour_commande' AS verification, CAST(count(*) FILTER (WHERE jour_commande IS NULL) AS BIGINT) AS echecs FROM fait_ventes
    UNION ALL SELECT 'fait_ventes.quantite' AS verification, CAST(count(*) FILTER (WHERE quantite IS NULL) AS BIGINT) AS echecs FROM fait_ventes
    UNION ALL SELECT 'fait_ventes.montant_ligne' AS verification, CAST(count(*) FILTER (WHERE montant_ligne IS NULL) AS BIGINT) AS echecs FROM fait_ventes
    UNION ALL SELECT 'fait_ventes.date_commande_chargement' AS verification, CAST(count(*) FILTER (WHERE date_commande_chargement IS NULL) AS BIGINT) AS echecs FROM fait_ventes
    UNION ALL SELECT 'fait_paiements.id_paiement' AS verification, CAST(count(*) FILTER (WHERE id_paiement IS NULL) AS BIGINT) AS echecs FROM fait_paiements
    UNION ALL SELECT 'fait_paiements.id_client' AS verification, CAST(count(*) FILTER (WHERE id_client IS NULL) AS BIGINT) AS echecs FROM fait_paiements
    UNION ALL SELECT 'fait_paiements.montant' AS verification, CAST(count(*) FILTER (WHERE montant IS NULL) AS BIGINT) AS echecs FROM fait_paiements
)
SELECT verification, echecs, CASE WHEN echecs = 0 THEN 'pass' ELSE 'error' END AS statut FROM checks
