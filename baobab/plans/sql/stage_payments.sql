SELECT * FROM stg_paiements
