, latest AS (
    SELECT max(COALESCE(try_strptime(date_commande, '%Y-%m-%d %H:%M:%S'), try_strptime(date_commande, '%d/%m/%Y %H:%M:%S'))) AS derniere_commande
    FROM t_commandes
),
aged AS (
    SELECT derniere_commande, CAST(date_diff('second', derniere_commande, TIMESTAMP '2026-01-01 06:00:00') AS BIGINT) AS age_secondes FROM latest
)
SELECT derniere_commande, age_secondes,
       CASE WHEN derniere_commande IS NULL OR age_secondes > 86400 THEN 'error'
            WHEN age_secondes > 43200 THEN 'warn' ELSE 'pass' END AS statut
FROM aged
