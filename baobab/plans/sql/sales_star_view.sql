, per_customer AS (
    SELECT id_client, CAST(count(DISTINCT id_commande) AS BIGINT) AS nb_commandes,
           CAST(sum(montant_ligne) AS BIGINT) AS ca_total, max(jour_commande) AS derniere_commande
    FROM ventes_officielles GROUP BY id_client
),
ref AS (SELECT max(derniere_commande) AS date_ref FROM per_customer),
rfm AS (
    SELECT p.id_client, p.nb_commandes, p.ca_total,
           CAST(date_diff('day', p.derniere_commande, ref.date_ref) AS BIGINT) AS jours_inactivite,
           CAST(date_diff('day', d.date_inscription, ref.date_ref) AS BIGINT) AS anciennete_jours
    FROM per_customer p JOIN dim_clients d ON p.id_client = d.id_client, ref
),
per_product AS (
    SELECT id_produit, CAST(sum(montant_ligne) AS BIGINT) AS ca_total, CAST(sum(marge_ligne) AS BIGINT) AS marge_total
    FROM ventes_officielles GROUP BY id_produit
),
perf AS (
    SELECT d.id_produit, COALESCE(p.ca_total, 0) AS ca_total,
           CASE WHEN COALESCE(p.ca_total, 0) > 0
                THEN sign(p.marge_total) * ((2 * abs(CAST(p.marge_total AS HUGEINT) * 1000) + p.ca_total) // (2 * p.ca_total)) / 10.0
                ELSE 0.0 END AS taux_marge_pct
    FROM dim_produits d LEFT JOIN per_product p ON d.id_produit = p.id_produit
),
client_labels AS (
    SELECT id_client, CASE WHEN id_client = -1 THEN 'ClientNonIdentifie'
        WHEN ca_total >= 500000 AND nb_commandes >= 8 THEN 'ClientVIP'
        WHEN ca_total >= 300000 AND jours_inactivite > 365 THEN 'ClientARisque'
        WHEN anciennete_jours <= 180 AND nb_commandes <= 2 THEN 'NouveauClient'
        ELSE 'ClientStandard' END AS label_client
    FROM rfm
),
product_labels AS (
    SELECT id_produit, CASE WHEN ca_total >= 15000000 AND taux_marge_pct >= 45 THEN 'ProduitStar'
        WHEN taux_marge_pct < 35 THEN 'ProduitMargeFaible' ELSE 'ProduitStandard' END AS label_produit
    FROM perf WHERE id_produit IS NOT NULL
)
SELECT f.*, dc.nom_complet, dc.ville, dc.pays, dp.nom_produit, dp.categorie, c.annee, c.annee_mois, c.nom_jour,
       cl.label_client, pl.label_produit
FROM fait_ventes f
LEFT JOIN dim_clients dc ON dc.id_client = f.id_client
LEFT JOIN dim_produits dp ON dp.id_produit = f.id_produit
LEFT JOIN dim_calendrier c ON c.jour = f.jour_commande
LEFT JOIN client_labels cl ON cl.id_client = f.id_client
LEFT JOIN product_labels pl ON pl.id_produit = f.id_produit
