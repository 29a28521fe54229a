SELECT CAST(date_trunc('month', jour_commande) AS DATE) AS mois, statut,
       CAST(COALESCE(sum(montant_ligne), 0) AS BIGINT) AS ca, CAST(COALESCE(sum(marge_ligne), 0) AS BIGINT) AS marge,
       CAST(COALESCE(sum(quantite), 0) AS BIGINT) AS quantite, CAST(count(*) AS BIGINT) AS nb_lignes,
       CAST(count(DISTINCT id_commande) AS BIGINT) AS nb_commandes
FROM fait_ventes GROUP BY 1, 2
