SELECT id_paiement, id_commande, montant FROM stg_paiements WHERE montant < 0
