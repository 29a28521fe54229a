, paid AS (
    SELECT id_commande, CAST(sum(montant) AS BIGINT) AS ca_paiements
    FROM fait_paiements WHERE est_reussi = 1 AND est_doublon = 0 GROUP BY id_commande
), lines AS (
    SELECT id_commande, CAST(sum(montant_ligne) AS BIGINT) AS ca_ventes FROM fait_ventes GROUP BY id_commande
)
SELECT p.id_commande, p.ca_paiements, l.ca_ventes, p.ca_paiements - l.ca_ventes AS ecart
FROM paid p LEFT JOIN lines l ON p.id_commande = l.id_commande
WHERE p.ca_paiements IS DISTINCT FROM l.ca_ventes
