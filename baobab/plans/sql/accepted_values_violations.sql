
SELECT 'stg_commandes.statut' AS verification, CAST(statut AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM stg_commandes WHERE statut IS NOT NULL AND statut NOT IN ('livree', 'retournee', 'en_preparation', 'annulee', 'expediee') GROUP BY statut
UNION ALL
SELECT 'stg_paiements.methode' AS verification, CAST(methode AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM stg_paiements WHERE methode IS NOT NULL AND methode NOT IN ('carte_bancaire', 'mobile_money', 'paiement_livraison') GROUP BY methode
UNION ALL
SELECT 'stg_paiements.statut_paiement' AS verification, CAST(statut_paiement AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM stg_paiements WHERE statut_paiement IS NOT NULL AND statut_paiement NOT IN ('reussi', 'echoue') GROUP BY statut_paiement
UNION ALL
SELECT 'stg_paiements.est_reussi' AS verification, CAST(est_reussi AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM stg_paiements WHERE est_reussi IS NOT NULL AND est_reussi NOT IN (0, 1) GROUP BY est_reussi
UNION ALL
SELECT 'stg_paiements.est_doublon' AS verification, CAST(est_doublon AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM stg_paiements WHERE est_doublon IS NOT NULL AND est_doublon NOT IN (0, 1) GROUP BY est_doublon
UNION ALL
SELECT 'stg_produits.statut' AS verification, CAST(statut AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM stg_produits WHERE statut IS NOT NULL AND statut NOT IN ('actif', 'inactif') GROUP BY statut
UNION ALL
SELECT 'fait_paiements.est_reussi' AS verification, CAST(est_reussi AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM fait_paiements WHERE est_reussi IS NOT NULL AND est_reussi NOT IN (0, 1) GROUP BY est_reussi
UNION ALL
SELECT 'fait_paiements.est_doublon' AS verification, CAST(est_doublon AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM fait_paiements WHERE est_doublon IS NOT NULL AND est_doublon NOT IN (0, 1) GROUP BY est_doublon
UNION ALL
SELECT 'fait_paiements.vrai_reussi' AS verification, CAST(vrai_reussi AS VARCHAR) AS valeur, CAST(count(*) AS BIGINT) AS occurrences FROM fait_paiements WHERE vrai_reussi IS NOT NULL AND vrai_reussi NOT IN (0, 1) GROUP BY vrai_reussi
