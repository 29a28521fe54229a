,
t_maj AS (
    SELECT trim(id_commande, w) AS id_commande, trim(date_commande, w) AS date_commande, trim(statut, w) AS statut
    FROM commandes_maj, ws
),
maj AS (
    SELECT DISTINCT
        CASE WHEN regexp_full_match(id_commande, '-?[0-9]+') THEN TRY_CAST(id_commande AS BIGINT) END AS id_commande,
        COALESCE(
            try_strptime(date_commande, '%Y-%m-%d %H:%M:%S'), try_strptime(date_commande, '%Y-%m-%d'),
            try_strptime(date_commande, '%d/%m/%Y %H:%M:%S'), try_strptime(date_commande, '%d/%m/%Y %H:%M'),
            try_strptime(date_commande, '%d/%m/%Y'), try_strptime(date_commande, '%m-%d-%Y %H:%M:%S'),
            try_strptime(date_commande, '%m-%d-%Y %H:%M'), try_strptime(date_commande, '%m-%d-%Y')) AS date_commande,
        lower(statut) AS statut_nouveau
    FROM t_maj
),
cutoff AS (SELECT max(date_commande_chargement) - INTERVAL 3 DAY AS c FROM fait_ventes),
target AS (SELECT id_commande, min(statut) AS statut_cible FROM fait_ventes GROUP BY id_commande),
candidates AS (
    SELECT m.id_commande, m.date_commande, t.statut_cible, m.statut_nouveau, t.id_commande IS NOT NULL AS present
    FROM maj m LEFT JOIN target t ON m.id_commande = t.id_commande, cutoff
    WHERE m.date_commande IS NULL OR m.date_commande <= cutoff.c
)
SELECT id_commande, date_commande, statut_cible, statut_nouveau,
       CASE WHEN NOT present THEN 'nouvelle' ELSE 'statut_modifie' END AS raison
FROM candidates
WHERE NOT present OR statut_cible IS DISTINCT FROM statut_nouveau
