, per_product AS (
    SELECT id_produit, CAST(sum(quantite) AS BIGINT) AS quantite_vendue,
           CAST(count(DISTINCT id_commande) AS BIGINT) AS nb_commandes,
           CAST(sum(montant_ligne) AS BIGINT) AS ca_total, CAST(sum(marge_ligne) AS BIGINT) AS marge_total
    FROM ventes_officielles GROUP BY id_produit
),
perf AS (
    SELECT d.id_produit, d.nom_produit, d.categorie, d.statut,
           COALESCE(p.quantite_vendue, 0) AS quantite_vendue, COALESCE(p.nb_commandes, 0) AS nb_commandes,
           COALESCE(p.ca_total, 0) AS ca_total, COALESCE(p.marge_total, 0) AS marge_total
    FROM dim_produits d LEFT JOIN per_product p ON d.id_produit = p.id_produit
)
-- Margin percent to one decimal, half away from zero, in exact integer arithmetic.
SELECT *, CASE WHEN ca_total > 0
               THEN sign(marge_total) * ((2 * abs(CAST(marge_total AS HUGEINT) * 1000) + ca_total) // (2 * ca_total)) / 10.0
               ELSE 0.0 END AS taux_marge_pct
FROM perf
