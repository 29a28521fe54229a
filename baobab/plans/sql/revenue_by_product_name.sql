SELECT d.nom_produit, CAST(sum(v.montant_ligne) AS BIGINT) AS ca_officiel
FROM ventes_officielles v LEFT JOIN dim_produits d ON v.id_produit = d.id_produit
GROUP BY d.nom_produit
ORDER BY ca_officiel DESC NULLS LAST, d.nom_produit NULLS FIRST
