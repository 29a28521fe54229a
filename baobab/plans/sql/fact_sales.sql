SELECT * FROM fait_ventes
