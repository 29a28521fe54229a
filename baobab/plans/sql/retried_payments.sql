, firsts AS (
    SELECT id_commande, arg_min(id_paiement, id_paiement) AS premier_succes, arg_min_null(montant, id_paiement) AS montant_premier
    FROM fait_paiements WHERE vrai_reussi = 1 GROUP BY id_commande
)
SELECT p.id_paiement, p.id_commande, p.id_client, p.montant, f.premier_succes, f.montant_premier
FROM fait_paiements p LEFT JOIN firsts f ON p.id_commande = f.id_commande
WHERE p.est_doublon = 1
