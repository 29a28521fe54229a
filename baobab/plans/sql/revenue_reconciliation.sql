, paid AS (SELECT * FROM fait_paiements WHERE est_reussi = 1 AND est_doublon = 0),
totals AS (
    SELECT (SELECT CAST(sum(montant) AS BIGINT) FROM paid) AS ca_paiements,
           (SELECT CAST(sum(montant_ligne) AS BIGINT) FROM fait_ventes WHERE id_commande IN (SELECT id_commande FROM paid)) AS ca_ventes
)
SELECT ca_paiements, ca_ventes, ca_paiements - ca_ventes AS ecart FROM totals
WHERE ca_paiements IS DISTINCT FROM ca_ventes
