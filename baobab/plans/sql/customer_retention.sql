, known AS (
    SELECT id_client, id_commande, montant_ligne, CAST(date_trunc('month', jour_commande) AS DATE) AS mois
    FROM ventes_officielles WHERE id_client <> -1 AND jour_commande IS NOT NULL
),
firsts AS (SELECT id_client, min(mois) AS cohorte FROM known GROUP BY id_client),
sizes AS (SELECT cohorte, count(*) AS taille_cohorte FROM firsts GROUP BY cohorte)
SELECT f.cohorte, CAST(date_diff('month', f.cohorte, k.mois) AS BIGINT) AS mois_ecoules,
       count(DISTINCT k.id_client) AS nb_clients, any_value(s.taille_cohorte) AS taille_cohorte,
       count(DISTINCT k.id_client) / any_value(s.taille_cohorte) AS taux_retention,
       CAST(COALESCE(sum(k.montant_ligne), 0) AS BIGINT) AS ca_officiel
FROM known k JOIN firsts f USING (id_client) JOIN sizes s USING (cohorte)
GROUP BY f.cohorte, k.mois
