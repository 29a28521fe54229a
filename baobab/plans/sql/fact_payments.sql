SELECT * FROM fait_paiements
