SELECT (SELECT CAST(count(*) AS BIGINT) FROM clients_brut) AS nb_lignes_brutes,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT CASE WHEN regexp_full_match(id_client, '-?[0-9]+') THEN TRY_CAST(id_client AS BIGINT) END FROM t_clients WHERE id_client IS NOT NULL)) AS nb_ids_bruts,
       (SELECT CAST(count(*) AS BIGINT) FROM stg_clients) AS nb_conserves,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT id_client, id_client_valide FROM int_correspondance_clients
            WHERE id_client IS NOT NULL AND id_client_valide IS NOT NULL AND id_client <> id_client_valide)) AS nb_fusionnes,
       (SELECT CAST(count(*) AS BIGINT) FROM clients_brut WHERE email IS NULL) AS nb_sans_email
