, meant AS (
    SELECT CASE WHEN regexp_full_match(trim(id_produit, w), '-?[0-9]+') THEN TRY_CAST(trim(id_produit, w) AS BIGINT) END AS id_produit,
           split_part(trim(prix_unitaire, w), ' ', 1) AS prix_lu, split_part(trim(cout_unitaire, w), ' ', 1) AS cout_lu,
           regexp_extract(regexp_replace(prix_unitaire, '[\s\p{Z}]', '', 'g'), '^(-?[0-9]+)([xX][oO][fF])?$', 1) AS prix_ecrit,
           regexp_extract(regexp_replace(cout_unitaire, '[\s\p{Z}]', '', 'g'), '^(-?[0-9]+)([xX][oO][fF])?$', 1) AS cout_ecrit
    FROM produits, ws
),
amounts AS (
    SELECT id_produit,
           CASE WHEN regexp_full_match(prix_lu, '-?[0-9]+') THEN TRY_CAST(prix_lu AS BIGINT) END AS prix_lu, TRY_CAST(NULLIF(prix_ecrit, '') AS BIGINT) AS prix_ecrit,
           CASE WHEN regexp_full_match(cout_lu, '-?[0-9]+') THEN TRY_CAST(cout_lu AS BIGINT) END AS cout_lu, TRY_CAST(NULLIF(cout_ecrit, '') AS BIGINT) AS cout_ecrit
    FROM meant
),
sold AS (SELECT id_produit, sum(quantite) AS quantite, sum(montant_ligne) AS ca FROM ventes_officielles GROUP BY id_produit)
SELECT a.id_produit, prix_lu, prix_ecrit, cout_lu, cout_ecrit, CAST(COALESCE(s.quantite, 0) AS BIGINT) AS quantite,
       CAST(COALESCE(s.ca, 0) AS BIGINT) AS ca_officiel, CAST(COALESCE(s.quantite, 0) * prix_ecrit AS BIGINT) AS ca_corrige
FROM amounts a LEFT JOIN sold s ON a.id_produit = s.id_produit
WHERE a.id_produit IS NOT NULL AND (prix_lu IS DISTINCT FROM prix_ecrit OR cout_lu IS DISTINCT FROM cout_ecrit)
