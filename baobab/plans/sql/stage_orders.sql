SELECT id_commande, id_client, date_commande, CAST(date_commande AS DATE) AS jour_commande, statut, canal,
       is_missing_id_commande, is_missing_id_client, is_missing_date_commande, is_missing_statut, is_missing_canal
FROM stg_commandes
