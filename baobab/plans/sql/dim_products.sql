SELECT * FROM dim_produits
