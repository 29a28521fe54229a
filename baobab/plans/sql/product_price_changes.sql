,
t_b1 AS (
    SELECT trim(id_produit, w) AS id_produit, trim(nom_produit, w) AS nom_produit, trim(categorie, w) AS categorie,
           trim(prix_unitaire, w) AS prix_unitaire, trim(cout_unitaire, w) AS cout_unitaire, trim(statut, w) AS statut
    FROM produits, ws
),
b1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id_produit ORDER BY nom_produit NULLS FIRST, categorie NULLS FIRST,
               prix_unitaire NULLS FIRST, cout_unitaire NULLS FIRST, statut NULLS FIRST) AS rn
        FROM (
            SELECT CASE WHEN regexp_full_match(id_produit, '-?[0-9]+') THEN TRY_CAST(id_produit AS BIGINT) END AS id_produit,
                   nom_produit, NULLIF(categorie, '') AS categorie,
                   CASE WHEN regexp_full_match(split_part(prix_unitaire, ' ', 1), '-?[0-9]+') THEN TRY_CAST(split_part(prix_unitaire, ' ', 1) AS BIGINT) END AS prix_unitaire,
                   CASE WHEN regexp_full_match(split_part(cout_unitaire, ' ', 1), '-?[0-9]+') THEN TRY_CAST(split_part(cout_unitaire, ' ', 1) AS BIGINT) END AS cout_unitaire,
                   lower(statut) AS statut
            FROM t_b1
        ) WHERE id_produit IS NOT NULL
    ) WHERE rn = 1
),
t_b2 AS (
    SELECT trim(id_produit, w) AS id_produit, trim(nom_produit, w) AS nom_produit, trim(categorie, w) AS categorie,
           trim(prix_unitaire, w) AS prix_unitaire, trim(cout_unitaire, w) AS cout_unitaire, trim(statut, w) AS statut
    FROM produits_maj, ws
),
b2 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id_produit ORDER BY nom_produit NULLS FIRST, categorie NULLS FIRST,
               prix_unitaire NULLS FIRST, cout_unitaire NULLS FIRST, statut NULLS FIRST) AS rn
        FROM (
            SELECT CASE WHEN regexp_full_match(id_produit, '-?[0-9]+') THEN TRY_CAST(id_produit AS BIGINT) END AS id_produit,
                   nom_produit, NULLIF(categorie, '') AS categorie,
                   CASE WHEN regexp_full_match(split_part(prix_unitaire, ' ', 1), '-?[0-9]+') THEN TRY_CAST(split_part(prix_unitaire, ' ', 1) AS BIGINT) END AS prix_unitaire,
                   CASE WHEN regexp_full_match(split_part(cout_unitaire, ' ', 1), '-?[0-9]+') THEN TRY_CAST(split_part(cout_unitaire, ' ', 1) AS BIGINT) END AS cout_unitaire,
                   lower(statut) AS statut
            FROM t_b2
        ) WHERE id_produit IS NOT NULL
    ) WHERE rn = 1
),
pairs AS (
    SELECT b1.*, b2.prix_unitaire AS prix2, b2.cout_unitaire AS cout2, b2.statut AS statut2, b2.id_produit IS NOT NULL AS in2,
           b2.nom_produit AS nom2, b2.categorie AS cat2,
           b2.id_produit IS NOT NULL AND (b1.prix_unitaire IS DISTINCT FROM b2.prix_unitaire
               OR b1.cout_unitaire IS DISTINCT FROM b2.cout_unitaire OR b1.statut IS DISTINCT FROM b2.statut) AS changed
    FROM b1 LEFT JOIN b2 ON b1.id_produit = b2.id_produit
),
history AS (
    SELECT id_produit, nom_produit, categorie, prix_unitaire, cout_unitaire, statut,
           TIMESTAMP '2026-01-01 06:00:00' AS valid_from,
           CASE WHEN changed THEN TIMESTAMP '2026-01-02 06:00:00' END AS valid_to
    FROM pairs
    UNION ALL
    SELECT id_produit, nom2, cat2, prix2, cout2, statut2, TIMESTAMP '2026-01-02 06:00:00', CAST(NULL AS TIMESTAMP)
    FROM pairs WHERE changed
    UNION ALL
    SELECT id_produit, nom_produit, categorie, prix_unitaire, cout_unitaire, statut, TIMESTAMP '2026-01-02 06:00:00', CAST(NULL AS TIMESTAMP)
    FROM b2 WHERE id_produit NOT IN (SELECT id_produit FROM b1)
)
SELECT id_produit, valid_to AS date_changement, prix_unitaire AS prix_avant, prix2 AS prix_apres,
       cout_unitaire AS cout_avant, cout2 AS cout_apres, statut AS statut_avant, statut2 AS statut_apres,
       CASE WHEN prix_unitaire IS NOT NULL AND prix2 IS NOT NULL AND prix_unitaire <> 0
            THEN sign(prix2 - prix_unitaire) * sign(prix_unitaire)
                 * ((2 * abs(CAST(prix2 - prix_unitaire AS HUGEINT) * 1000) + abs(prix_unitaire)) // (2 * abs(prix_unitaire))) / 10.0
       END AS variation_prix_pct
FROM (SELECT p.*, TIMESTAMP '2026-01-02 06:00:00' AS valid_to FROM pairs p WHERE changed)
