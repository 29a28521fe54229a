SELECT * FROM stg_produits
