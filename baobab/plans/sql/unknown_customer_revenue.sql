, known AS (SELECT DISTINCT id_client FROM typed_clients WHERE id_client IS NOT NULL),
order_client AS (SELECT DISTINCT id_commande, id_client FROM stg_commandes)
SELECT CASE WHEN o.id_client IS NULL THEN 'id_manquant'
            WHEN o.id_client NOT IN (SELECT id_client FROM known) THEN 'client_absent'
            ELSE 'email_non_rapproche' END AS raison,
       CAST(count(DISTINCT v.id_commande) AS BIGINT) AS nb_commandes, CAST(count(*) AS BIGINT) AS nb_lignes,
       CAST(sum(v.montant_ligne) AS BIGINT) AS ca_officiel
FROM ventes_officielles v JOIN order_client o ON v.id_commande = o.id_commande
WHERE v.id_client = -1
GROUP BY 1
