,
t_clients2 AS (
    SELECT trim(id_client, w) AS id_client, trim(email, w) AS email, trim(prenom, w) AS prenom,
           trim(nom, w) AS nom, trim(ville, w) AS ville, trim(pays, w) AS pays,
           trim(date_inscription, w) AS date_inscription, trim(telephone, w) AS telephone
    FROM clients_maj, ws
),
typed_clients2 AS (
    SELECT
        CASE WHEN regexp_full_match(id_client, '-?[0-9]+') THEN TRY_CAST(id_client AS BIGINT) END AS id_client,
        lower(email) AS email,
        upper(substr(prenom, 1, 1)) || lower(substr(prenom, 2)) AS prenom,
        upper(nom) AS nom,
        (upper(substr(prenom, 1, 1)) || lower(substr(prenom, 2))) || ' ' || upper(nom) AS nom_complet,
        lower(ville) AS ville,
        CASE
            WHEN lower(pays) IN ('ci', 'cote d''ivoire', 'côte d''ivoire') THEN 'Côte d''Ivoire'
            WHEN lower(pays) IN ('sn', 'senegal', 'sénégal') THEN 'Sénégal'
            WHEN lower(pays) IN ('fr', 'france') THEN 'France'
            WHEN lower(pays) IN ('ml', 'mali') THEN 'Mali'
            ELSE pays
        END AS pays,
        CAST(COALESCE(
            try_strptime(date_inscription, '%Y-%m-%d %H:%M:%S'), try_strptime(date_inscription, '%Y-%m-%d'),
            try_strptime(date_inscription, '%d/%m/%Y %H:%M:%S'), try_strptime(date_inscription, '%d/%m/%Y %H:%M'),
            try_strptime(date_inscription, '%d/%m/%Y'), try_strptime(date_inscription, '%m-%d-%Y %H:%M:%S'),
            try_strptime(date_inscription, '%m-%d-%Y %H:%M'), try_strptime(date_inscription, '%m-%d-%Y')) AS DATE) AS date_inscription,
        NULLIF(telephone, '') AS telephone,
        id_client IS NULL OR lower(id_client) IN ('', 'nan') AS is_missing_id_client,
        email IS NULL OR lower(email) IN ('', 'nan') AS is_missing_email,
        prenom IS NULL OR lower(prenom) IN ('', 'nan') AS is_missing_prenom,
        nom IS NULL OR lower(nom) IN ('', 'nan') AS is_missing_nom,
        ville IS NULL OR lower(ville) IN ('', 'nan') AS is_missing_ville,
        pays IS NULL OR lower(pays) IN ('', 'nan') AS is_missing_pays,
        date_inscription IS NULL OR lower(date_inscription) IN ('', 'nan') AS is_missing_date_inscription,
        telephone IS NULL OR lower(telephone) IN ('', 'nan') AS is_missing_telephone
    FROM t_clients2
),
stg_clients2 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY email
            ORDER BY date_inscription NULLS FIRST, id_client NULLS FIRST, prenom NULLS FIRST, nom NULLS FIRST,
                     nom_complet NULLS FIRST, ville NULLS FIRST, pays NULLS FIRST, telephone NULLS FIRST
        ) AS rn
        FROM typed_clients2
    ) WHERE rn = 1
),
b1 AS (
    SELECT id_client, email, prenom, nom, nom_complet, ville, pays, date_inscription, telephone FROM (SELECT *, row_number() OVER (PARTITION BY id_client ORDER BY email NULLS FIRST, prenom NULLS FIRST, nom NULLS FIRST, nom_complet NULLS FIRST, ville NULLS FIRST, pays NULLS FIRST, date_inscription NULLS FIRST, telephone NULLS FIRST) AS rn FROM stg_clients WHERE id_client IS NOT NULL) WHERE rn = 1
),
b2 AS (
    SELECT id_client, email, prenom, nom, nom_complet, ville, pays, date_inscription, telephone FROM (SELECT *, row_number() OVER (PARTITION BY id_client ORDER BY email NULLS FIRST, prenom NULLS FIRST, nom NULLS FIRST, nom_complet NULLS FIRST, ville NULLS FIRST, pays NULLS FIRST, date_inscription NULLS FIRST, telephone NULLS FIRST) AS rn FROM stg_clients2 WHERE id_client IS NOT NULL) WHERE rn = 1
),
pairs AS (
    SELECT b1.*, b2.id_client IS NOT NULL AND (b1.ville IS DISTINCT FROM b2.ville OR b1.pays IS DISTINCT FROM b2.pays) AS changed
    FROM b1 LEFT JOIN b2 ON b1.id_client = b2.id_client
),
history AS (
    SELECT id_client, email, prenom, nom, nom_complet, ville, pays, date_inscription, telephone, TIMESTAMP '2026-01-01 06:00:00' AS valid_from, CASE WHEN changed THEN TIMESTAMP '2026-01-02 06:00:00' END AS valid_to
    FROM pairs
    UNION ALL
    SELECT id_client, email, prenom, nom, nom_complet, ville, pays, date_inscription, telephone, TIMESTAMP '2026-01-02 06:00:00', CAST(NULL AS TIMESTAMP)
    FROM b2 WHERE id_client IN (SELECT id_client FROM pairs WHERE changed) OR id_client NOT IN (SELECT id_client FROM b1)
)
SELECT a.id_client, a.valid_to AS date_changement, a.ville AS ville_avant, a.pays AS pays_avant, b.ville AS ville_apres, b.pays AS pays_apres
FROM history a LEFT JOIN history b ON a.id_client = b.id_client AND b.valid_from = a.valid_to
WHERE a.valid_to IS NOT NULL
