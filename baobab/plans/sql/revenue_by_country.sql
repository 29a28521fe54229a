SELECT d.pays, CAST(sum(v.montant_ligne) AS BIGINT) AS ca_officiel,
       CAST(count(DISTINCT v.id_commande) AS BIGINT) AS nb_commandes_officiel
FROM ventes_officielles v LEFT JOIN dim_clients d ON v.id_client = d.id_client
GROUP BY d.pays
ORDER BY ca_officiel DESC NULLS LAST, d.pays NULLS FIRST
