, per_customer AS (
    SELECT id_client, CAST(count(DISTINCT id_commande) AS BIGINT) AS nb_commandes,
           CAST(sum(montant_ligne) AS BIGINT) AS ca_total, max(jour_commande) AS derniere_commande
    FROM ventes_officielles GROUP BY id_client
),
ref AS (SELECT max(derniere_commande) AS date_ref FROM per_customer)
SELECT p.id_client, d.nom_complet, d.pays, d.date_inscription, p.nb_commandes, p.ca_total, p.derniere_commande,
       CAST(date_diff('day', p.derniere_commande, ref.date_ref) AS BIGINT) AS jours_inactivite,
       CAST(date_diff('day', d.date_inscription, ref.date_ref) AS BIGINT) AS anciennete_jours
FROM per_customer p JOIN dim_clients d ON p.id_client = d.id_client, ref
