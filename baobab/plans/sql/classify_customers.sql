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
per_product AS (
    SELECT id_produit, CAST(sum(quantite) AS BIGINT) AS quantite_vendue, CAST(count(DISTINCT id_commande) AS BIGINT) AS nb_commandes,
           CAST(sum(montant_ligne) AS BIGINT) AS ca_total, CAST(sum(marge_ligne) AS BIGINT) AS marge_total
    FROM ventes_officielles GROUP BY id_produit
),
perf0 AS (
    SELECT d.id_produit, d.nom_produit, d.categorie, d.statut,
           COALESCE(p.quantite_vendue, 0) AS quantite_vendue, COALESCE(p.nb_commandes, 0) AS nb_commandes,
           COALESCE(p.ca_total, 0) AS ca_total, COALESCE(p.marge_total, 0) AS marge_total
    FROM dim_produits d LEFT JOIN per_product p ON d.id_produit = p.id_produit
),
perf AS (
    SELECT *, CASE WHEN ca_total > 0
                   THEN sign(marge_total) * ((2 * abs(CAST(marge_total AS HUGEINT) * 1000) + ca_total) // (2 * ca_total)) / 10.0
                   ELSE 0.0 END AS taux_marge_pct
    FROM perf0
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
product_labels AS (
    SELECT id_produit, CASE
        WHEN ca_total >= 15000000 AND taux_marge_pct >= 45 THEN 'ProduitStar'
        WHEN taux_marge_pct < 35 THEN 'ProduitMargeFaible'
        ELSE 'ProduitStandard' END AS label
    FROM perf WHERE id_produit IS NOT NULL
),
decisions AS (
    SELECT 'Client' AS entity_type, id_client AS entity_id, label FROM client_labels
    UNION ALL
    SELECT 'Produit', id_produit, label FROM product_labels
)
SELECT id_client, label FROM client_labels
