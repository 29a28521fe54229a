
SELECT 'id_ligne' AS col_a, 'id_commande' AS col_b, CAST(count(*) FILTER (WHERE id_ligne IS NOT NULL AND id_commande IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE id_ligne IS NOT NULL AND id_commande IS NOT NULL) >= 2 AND stddev_pop(id_ligne) FILTER (WHERE id_commande IS NOT NULL) > 0 AND stddev_pop(id_commande) FILTER (WHERE id_ligne IS NOT NULL) > 0 THEN corr(id_ligne, id_commande) END AS correlation FROM stg_lignes_commandes
UNION ALL
SELECT 'id_ligne' AS col_a, 'id_produit' AS col_b, CAST(count(*) FILTER (WHERE id_ligne IS NOT NULL AND id_produit IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE id_ligne IS NOT NULL AND id_produit IS NOT NULL) >= 2 AND stddev_pop(id_ligne) FILTER (WHERE id_produit IS NOT NULL) > 0 AND stddev_pop(id_produit) FILTER (WHERE id_ligne IS NOT NULL) > 0 THEN corr(id_ligne, id_produit) END AS correlation FROM stg_lignes_commandes
UNION ALL
SELECT 'id_ligne' AS col_a, 'quantite' AS col_b, CAST(count(*) FILTER (WHERE id_ligne IS NOT NULL AND quantite IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE id_ligne IS NOT NULL AND quantite IS NOT NULL) >= 2 AND stddev_pop(id_ligne) FILTER (WHERE quantite IS NOT NULL) > 0 AND stddev_pop(quantite) FILTER (WHERE id_ligne IS NOT NULL) > 0 THEN corr(id_ligne, quantite) END AS correlation FROM stg_lignes_commandes
UNION ALL
SELECT 'id_commande' AS col_a, 'id_produit' AS col_b, CAST(count(*) FILTER (WHERE id_commande IS NOT NULL AND id_produit IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE id_commande IS NOT NULL AND id_produit IS NOT NULL) >= 2 AND stddev_pop(id_commande) FILTER (WHERE id_produit IS NOT NULL) > 0 AND stddev_pop(id_produit) FILTER (WHERE id_commande IS NOT NULL) > 0 THEN corr(id_commande, id_produit) END AS correlation FROM stg_lignes_commandes
UNION ALL
SELECT 'id_commande' AS col_a, 'quantite' AS col_b, CAST(count(*) FILTER (WHERE id_commande IS NOT NULL AND quantite IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE id_commande IS NOT NULL AND quantite IS NOT NULL) >= 2 AND stddev_pop(id_commande) FILTER (WHERE quantite IS NOT NULL) > 0 AND stddev_pop(quantite) FILTER (WHERE id_commande IS NOT NULL) > 0 THEN corr(id_commande, quantite) END AS correlation FROM stg_lignes_commandes
UNION ALL
SELECT 'id_produit' AS col_a, 'quantite' AS col_b, CAST(count(*) FILTER (WHERE id_produit IS NOT NULL AND quantite IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE id_produit IS NOT NULL AND quantite IS NOT NULL) >= 2 AND stddev_pop(id_produit) FILTER (WHERE quantite IS NOT NULL) > 0 AND stddev_pop(quantite) FILTER (WHERE id_produit IS NOT NULL) > 0 THEN corr(id_produit, quantite) END AS correlation FROM stg_lignes_commandes
