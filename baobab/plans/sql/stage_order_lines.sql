SELECT * FROM stg_lignes_commandes
