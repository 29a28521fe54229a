, totals AS (
    SELECT CAST(COALESCE(sum(montant_ligne), 0) AS BIGINT) AS ca_brut,
           CAST(COALESCE(sum(CASE WHEN statut IS NOT NULL AND statut NOT IN ('annulee', 'retournee') THEN montant_ligne END), 0) AS BIGINT) AS ca_officiel,
           CAST(COALESCE(sum(CASE WHEN statut IS NOT NULL AND statut NOT IN ('annulee', 'retournee') THEN marge_ligne END), 0) AS BIGINT) AS marge,
           CAST(count(DISTINCT CASE WHEN statut IS NOT NULL AND statut NOT IN ('annulee', 'retournee') THEN id_commande END) AS BIGINT) AS nb_commandes_officiel
    FROM fait_ventes
)
SELECT ca_brut, ca_officiel, marge, nb_commandes_officiel,
       CASE WHEN ca_officiel <> 0 THEN CAST(marge AS DOUBLE) / ca_officiel END AS taux_marge,
       CASE WHEN nb_commandes_officiel <> 0 THEN CAST(ca_officiel AS DOUBLE) / nb_commandes_officiel END AS panier_moyen
FROM totals
