SELECT c.annee, CAST(sum(v.montant_ligne) AS BIGINT) AS ca_officiel
FROM ventes_officielles v LEFT JOIN dim_calendrier c ON c.jour = v.jour_commande
GROUP BY c.annee
ORDER BY ca_officiel DESC NULLS LAST, c.annee NULLS FIRST
