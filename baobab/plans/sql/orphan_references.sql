, checks AS (
    SELECT 'stg_commandes.id_client' AS verification, 'stg_clients' AS parent, CAST(count(*) AS BIGINT) AS echecs, 'warn' AS severite FROM stg_commandes x WHERE x.id_client IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_clients y WHERE y.id_client = x.id_client)
    UNION ALL SELECT 'stg_lignes_commandes.id_commande' AS verification, 'stg_commandes' AS parent, CAST(count(*) AS BIGINT) AS echecs, 'error' AS severite FROM stg_lignes_commandes x WHERE x.id_commande IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_commandes y WHERE y.id_commande = x.id_commande)
    UNION ALL SELECT 'stg_lignes_commandes.id_produit' AS verification, 'stg_produits' AS parent, CAST(count(*) AS BIGINT) AS echecs, 'error' AS severite FROM stg_lignes_commandes x WHERE x.id_produit IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_produits y WHERE y.id_produit = x.id_produit)
    UNION ALL SELECT 'stg_paiements.id_commande' AS verification, 'stg_commandes' AS parent, CAST(count(*) AS BIGINT) AS echecs, 'error' AS severite FROM stg_paiements x WHERE x.id_commande IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_commandes y WHERE y.id_commande = x.id_commande)
    UNION ALL SELECT 'fait_ventes.id_client' AS verification, 'dim_clients' AS parent, CAST(count(*) AS BIGINT) AS echecs, 'error' AS severite FROM fait_ventes x WHERE x.id_client IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_clients y WHERE y.id_client = x.id_client)
    UNION ALL SELECT 'fait_ventes.id_produit' AS verification, 'dim_produits' AS parent, CAST(count(*) AS BIGINT) AS echecs, 'error' AS severite FROM fait_ventes x WHERE x.id_produit IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_produits y WHERE y.id_produit = x.id_produit)
    UNION ALL SELECT 'fait_ventes.jour_commande' AS verification, 'dim_calendrier' AS parent, CAST(count(*) AS BIGINT) AS echecs, 'error' AS severite FROM fait_ventes x WHERE x.jour_commande IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_calendrier y WHERE y.jour = x.jour_commande)
    UNION ALL SELECT 'fait_paiements.id_client' AS verification, 'dim_clients' AS parent, CAST(count(*) AS BIGINT) AS echecs, 'error' AS severite FROM fait_paiements x WHERE x.id_client IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_clients y WHERE y.id_client = x.id_client)
)
SELECT verification, parent, echecs, severite, CASE WHEN echecs = 0 THEN 'pass' ELSE severite END AS statut FROM checks
