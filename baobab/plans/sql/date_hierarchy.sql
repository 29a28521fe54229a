, bounds AS (
    SELECT min(CAST(date_commande AS DATE)) AS lo, max(CAST(date_commande AS DATE)) AS hi FROM stg_commandes
),
days AS (
    SELECT CAST(g.d AS DATE) AS jour
    FROM bounds, generate_series(make_timestamp(year(lo), 1, 1, 0, 0, 0), make_timestamp(year(hi), 12, 31, 0, 0, 0), INTERVAL 1 DAY) AS g(d)
    WHERE lo IS NOT NULL
)
SELECT jour, CAST(year(jour) AS BIGINT) AS annee, 'Qtr ' || CAST(quarter(jour) AS VARCHAR) AS trimestre,
       CAST(quarter(jour) AS BIGINT) AS numero_trimestre, strftime(jour, '%B') AS mois,
       CAST(month(jour) AS BIGINT) AS numero_mois, CAST(day(jour) AS BIGINT) AS jour_du_mois
FROM days
