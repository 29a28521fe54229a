
SELECT 'stg_clients.id_client' AS verification, CAST(id_client AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM stg_clients WHERE id_client IS NOT NULL GROUP BY id_client HAVING count(*) > 1
UNION ALL
SELECT 'stg_clients.email' AS verification, CAST(email AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM stg_clients WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'stg_commandes.id_commande' AS verification, CAST(id_commande AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM stg_commandes WHERE id_commande IS NOT NULL GROUP BY id_commande HAVING count(*) > 1
UNION ALL
SELECT 'stg_lignes_commandes.id_ligne' AS verification, CAST(id_ligne AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM stg_lignes_commandes WHERE id_ligne IS NOT NULL GROUP BY id_ligne HAVING count(*) > 1
UNION ALL
SELECT 'stg_paiements.id_paiement' AS verification, CAST(id_paiement AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM stg_paiements WHERE id_paiement IS NOT NULL GROUP BY id_paiement HAVING count(*) > 1
UNION ALL
SELECT 'stg_produits.id_produit' AS verification, CAST(id_produit AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM stg_produits WHERE id_produit IS NOT NULL GROUP BY id_produit HAVING count(*) > 1
UNION ALL
SELECT 'dim_clients.id_client' AS verification, CAST(id_client AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM dim_clients WHERE id_client IS NOT NULL GROUP BY id_client HAVING count(*) > 1
UNION ALL
SELECT 'dim_produits.id_produit' AS verification, CAST(id_produit AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM dim_produits WHERE id_produit IS NOT NULL GROUP BY id_produit HAVING count(*) > 1
UNION ALL
SELECT 'dim_calendrier.jour' AS verification, strftime(jour, '%Y-%m-%d') AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM dim_calendrier WHERE jour IS NOT NULL GROUP BY jour HAVING count(*) > 1
UNION ALL
SELECT 'fait_ventes.id_ligne' AS verification, CAST(id_ligne AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM fait_ventes WHERE id_ligne IS NOT NULL GROUP BY id_ligne HAVING count(*) > 1
UNION ALL
SELECT 'fait_paiements.id_paiement' AS verification, CAST(id_paiement AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM fait_paiements WHERE id_paiement IS NOT NULL GROUP BY id_paiement HAVING count(*) > 1
