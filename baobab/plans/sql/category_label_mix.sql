, per_customer AS (
    SELECT id_client, CAST(count(DISTINCT id_commande) AS BIGINT) AS nb_commandes,
           CAST(sum(montant_ligne) AS BIGINT) AS ca_total, max(jour_commande) AS derniere_commande
    FROM ventes_officielles GROUP BY id_client
),
ref AS (SELECT max(derniere_commande) AS date_ref FROM per_customer),
rfm AS (
    SELECT p.id_client, d.nom_complet, d.pays, d.date_inscription, p.nb_commandes, p.ca_total, p.derniere_commande,
           CAST(date_diff('day', p.derniere_commande, ref.date_ref) AS BIGINT) AS jours_inactivite,
           CAST(date_diff('day', d.date_inscription, ref.date_ref) AS BIGINT) AS anciennete_jours
    FROM per_customer p JOIN dim_clients d ON p.id_client = d.id_client, ref
),
client_labels AS (
    SELECT id_client, CASE
        WHEN id_client = -1 THEN 'ClientNonIdentifie'
        WHEN ca_total >= 500000 AND nb_commandes >= 8 THEN 'ClientVIP'
        WHEN ca_total >= 300000 AND jours_inactivite > 365 THEN 'ClientARisque'
        WHEN anciennete_jours <= 180 AND nb_commandes <= 2 THEN 'NouveauClient'
        ELSE 'ClientStandard' END AS label
    FROM rfm
),
sales AS (
    SELECT o.id_client, l.id_commande, COALESCE(p.categorie, 'Non catégorisé') AS categorie,
           l.quantite * p.prix_unitaire AS montant_ligne
    FROM lines_once l
    JOIN orders_resolved o ON l.id_commande = o.id_commande
    JOIN stg_produits p ON l.id_produit = p.id_produit
    WHERE o.statut IS NOT NULL AND o.statut NOT IN ('annulee', 'retournee')
)
SELECT c.label, s.categorie,
       CAST(count(DISTINCT s.id_client) AS BIGINT) AS nb_clients,
       CAST(count(DISTINCT s.id_commande) AS BIGINT) AS nb_commandes,
       CAST(sum(s.montant_ligne) AS BIGINT) AS ca_officiel
FROM sales s LEFT JOIN client_labels c ON s.id_client = c.id_client
GROUP BY c.label, s.categorie
