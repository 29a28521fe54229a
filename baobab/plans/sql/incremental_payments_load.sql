,
n_orders AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(id_commande, '-?[0-9]+') THEN TRY_CAST(id_commande AS BIGINT) END AS id_commande, CASE WHEN regexp_full_match(id_client, '-?[0-9]+') THEN TRY_CAST(id_client AS BIGINT) END AS id_client, COALESCE(try_strptime(date_commande, '%Y-%m-%d %H:%M:%S'), try_strptime(date_commande, '%Y-%m-%d'), try_strptime(date_commande, '%d/%m/%Y %H:%M:%S'), try_strptime(date_commande, '%d/%m/%Y %H:%M'), try_strptime(date_commande, '%d/%m/%Y'), try_strptime(date_commande, '%m-%d-%Y %H:%M:%S'), try_strptime(date_commande, '%m-%d-%Y %H:%M'), try_strptime(date_commande, '%m-%d-%Y')) AS date_commande,
           lower(statut) AS statut, lower(canal) AS canal
    FROM (SELECT trim(id_commande, w) AS id_commande, trim(id_client, w) AS id_client, trim(date_commande, w) AS date_commande, trim(statut, w) AS statut, trim(canal, w) AS canal FROM commandes_maj, ws)
),
n_orders_resolved AS (
    SELECT o.id_commande, COALESCE(m.id_client_valide, -1) AS id_client, o.date_commande,
           CAST(o.date_commande AS DATE) AS jour_commande, o.canal
    FROM n_orders o LEFT JOIN map_one m ON o.id_client = m.id_client
),
n_typed AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(id_paiement, '-?[0-9]+') THEN TRY_CAST(id_paiement AS BIGINT) END AS id_paiement, CASE WHEN regexp_full_match(id_commande, '-?[0-9]+') THEN TRY_CAST(id_commande AS BIGINT) END AS id_commande, CASE WHEN regexp_full_match(montant, '-?[0-9]+') THEN TRY_CAST(montant AS BIGINT) END AS montant,
           replace(lower(methode), ' ', '_') AS methode, lower(statut_paiement) AS statut_paiement,
           id_paiement IS NULL OR lower(id_paiement) IN ('', 'nan') AS m1, id_commande IS NULL OR lower(id_commande) IN ('', 'nan') AS m2,
           montant IS NULL OR lower(montant) IN ('', 'nan') AS m3, methode IS NULL OR lower(methode) IN ('', 'nan') AS m4,
           statut_paiement IS NULL OR lower(statut_paiement) IN ('', 'nan') AS m5
    FROM (SELECT trim(id_paiement, w) AS id_paiement, trim(id_commande, w) AS id_commande, trim(montant, w) AS montant, trim(methode, w) AS methode, trim(statut_paiement, w) AS statut_paiement FROM paiements_maj, ws)
),
n_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_commande, statut_paiement ORDER BY id_paiement NULLS FIRST) AS rang FROM n_typed
),
batch AS (
    SELECT p.id_paiement, p.id_commande, o.id_client, o.jour_commande, o.canal, p.methode, p.statut_paiement,
           CAST(CASE WHEN p.statut_paiement = 'reussi' THEN 1 ELSE 0 END AS BIGINT) AS est_reussi,
           CAST(CASE WHEN p.statut_paiement = 'reussi' AND p.rang = 1 THEN 1 ELSE 0 END AS BIGINT) AS vrai_reussi,
           CAST(CASE WHEN p.statut_paiement = 'reussi' AND p.rang > 1 THEN 1 ELSE 0 END AS BIGINT) AS est_doublon,
           p.montant, o.date_commande AS date_commande_chargement
    FROM n_ranked p JOIN n_orders_resolved o ON p.id_commande = o.id_commande
    WHERE p.id_paiement IS NOT NULL
),
cutoff AS (SELECT max(date_commande_chargement) - INTERVAL 3 DAY AS c FROM fait_paiements),
kept AS (SELECT b.* FROM batch b, cutoff WHERE cutoff.c IS NULL OR b.date_commande_chargement > cutoff.c)
SELECT * FROM fait_paiements WHERE id_paiement NOT IN (SELECT id_paiement FROM kept WHERE id_paiement IS NOT NULL)
UNION ALL
SELECT * FROM kept
