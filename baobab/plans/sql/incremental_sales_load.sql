,
n_orders AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(id_commande, '-?[0-9]+') THEN TRY_CAST(id_commande AS BIGINT) END AS id_commande, CASE WHEN regexp_full_match(id_client, '-?[0-9]+') THEN TRY_CAST(id_client AS BIGINT) END AS id_client, COALESCE(try_strptime(date_commande, '%Y-%m-%d %H:%M:%S'), try_strptime(date_commande, '%Y-%m-%d'), try_strptime(date_commande, '%d/%m/%Y %H:%M:%S'), try_strptime(date_commande, '%d/%m/%Y %H:%M'), try_strptime(date_commande, '%d/%m/%Y'), try_strptime(date_commande, '%m-%d-%Y %H:%M:%S'), try_strptime(date_commande, '%m-%d-%Y %H:%M'), try_strptime(date_commande, '%m-%d-%Y')) AS date_commande,
           lower(statut) AS statut, lower(canal) AS canal
    FROM (SELECT trim(id_commande, w) AS id_commande, trim(id_client, w) AS id_client, trim(date_commande, w) AS date_commande, trim(statut, w) AS statut, trim(canal, w) AS canal FROM commandes_maj, ws)
),
n_orders_resolved AS (
    SELECT o.id_commande, COALESCE(m.id_client_valide, -1) AS id_client, o.date_commande,
           CAST(o.date_commande AS DATE) AS jour_commande, o.statut, o.canal
    FROM n_orders o LEFT JOIN map_one m ON o.id_client = m.id_client
),
n_lines AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(id_ligne, '-?[0-9]+') THEN TRY_CAST(id_ligne AS BIGINT) END AS id_ligne, CASE WHEN regexp_full_match(id_commande, '-?[0-9]+') THEN TRY_CAST(id_commande AS BIGINT) END AS id_commande, CASE WHEN regexp_full_match(id_produit, '-?[0-9]+') THEN TRY_CAST(id_produit AS BIGINT) END AS id_produit, CASE WHEN regexp_full_match(quantite, '-?[0-9]+') THEN TRY_CAST(quantite AS BIGINT) END AS quantite
    FROM (SELECT trim(id_ligne, w) AS id_ligne, trim(id_commande, w) AS id_commande, trim(id_produit, w) AS id_produit, trim(quantite, w) AS quantite FROM lignes_maj, ws)
),
n_products AS (
    SELECT CASE WHEN regexp_full_match(id_produit, '-?[0-9]+') THEN TRY_CAST(id_produit AS BIGINT) END AS id_produit, CASE WHEN regexp_full_match(split_part(prix_unitaire, ' ', 1), '-?[0-9]+') THEN TRY_CAST(split_part(prix_unitaire, ' ', 1) AS BIGINT) END AS prix_unitaire, CASE WHEN regexp_full_match(split_part(cout_unitaire, ' ', 1), '-?[0-9]+') THEN TRY_CAST(split_part(cout_unitaire, ' ', 1) AS BIGINT) END AS cout_unitaire
    FROM (SELECT trim(id_produit, w) AS id_produit, trim(prix_unitaire, w) AS prix_unitaire, trim(cout_unitaire, w) AS cout_unitaire FROM produits_maj, ws)
),
batch AS (
    SELECT l.id_ligne, l.id_commande, o.id_client, l.id_produit, o.jour_commande,
           o.date_commande AS date_commande_chargement, o.statut, o.canal, l.quantite,
           l.quantite * p.prix_unitaire AS montant_ligne, l.quantite * p.cout_unitaire AS cout_ligne,
           l.quantite * (p.prix_unitaire - p.cout_unitaire) AS marge_ligne
    FROM n_lines l JOIN n_orders_resolved o ON l.id_commande = o.id_commande JOIN n_products p ON l.id_produit = p.id_produit
),
cutoff AS (SELECT max(date_commande_chargement) - INTERVAL 3 DAY AS c FROM fait_ventes),
kept AS (SELECT b.* FROM batch b, cutoff WHERE cutoff.c IS NULL OR b.date_commande_chargement > cutoff.c)
SELECT * FROM fait_ventes WHERE id_ligne NOT IN (SELECT id_ligne FROM kept WHERE id_ligne IS NOT NULL)
UNION ALL
SELECT * FROM kept
