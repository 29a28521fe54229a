
SELECT 'clients_brut' AS table_name, 'id_client' AS colonne, id_client AS cle, id_client AS valeur FROM clients_brut WHERE NOT (id_client IS NULL OR lower(trim(id_client, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND CASE WHEN regexp_full_match(trim(id_client, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '-?[0-9]+') THEN TRY_CAST(trim(id_client, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS BIGINT) END IS NULL
UNION ALL
SELECT 'clients_brut' AS table_name, 'date_inscription' AS colonne, id_client AS cle, date_inscription AS valeur FROM clients_brut WHERE NOT (date_inscription IS NULL OR lower(trim(date_inscription, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND COALESCE(try_strptime(trim(date_inscription, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(date_inscription, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%Y-%m-%d'), try_strptime(trim(date_inscription, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%d/%m/%Y %H:%M:%S'), try_strptime(trim(date_inscription, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%d/%m/%Y %H:%M'), try_strptime(trim(date_inscription, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%d/%m/%Y'), try_strptime(trim(date_inscription, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%m-%d-%Y %H:%M:%S'), try_strptime(trim(date_inscription, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%m-%d-%Y %H:%M'), try_strptime(trim(date_inscription, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%m-%d-%Y')) IS NULL
UNION ALL
SELECT 'produits' AS table_name, 'id_produit' AS colonne, id_produit AS cle, id_produit AS valeur FROM produits WHERE NOT (id_produit IS NULL OR lower(trim(id_produit, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND CASE WHEN regexp_full_match(trim(id_produit, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '-?[0-9]+') THEN TRY_CAST(trim(id_produit, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS BIGINT) END IS NULL
UNION ALL
SELECT 'produits' AS table_name, 'prix_unitaire' AS colonne, id_produit AS cle, prix_unitaire AS valeur FROM produits WHERE NOT (prix_unitaire IS NULL OR lower(trim(prix_unitaire, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND CASE WHEN regexp_full_match(split_part(trim(prix_unitaire, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), ' ', 1), '-?[0-9]+') THEN TRY_CAST(split_part(trim(prix_unitaire, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), ' ', 1) AS BIGINT) END IS NULL
UNION ALL
SELECT 'produits' AS table_name, 'cout_unitaire' AS colonne, id_produit AS cle, cout_unitaire AS valeur FROM produits WHERE NOT (cout_unitaire IS NULL OR lower(trim(cout_unitaire, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND CASE WHEN regexp_full_match(split_part(trim(cout_unitaire, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), ' ', 1), '-?[0-9]+') THEN TRY_CAST(split_part(trim(cout_unitaire, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), ' ', 1) AS BIGINT) END IS NULL
UNION ALL
SELECT 'commandes' AS table_name, 'id_commande' AS colonne, id_commande AS cle, id_commande AS valeur FROM commandes WHERE NOT (id_commande IS NULL OR lower(trim(id_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND CASE WHEN regexp_full_match(trim(id_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '-?[0-9]+') THEN TRY_CAST(trim(id_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS BIGINT) END IS NULL
UNION ALL
SELECT 'commandes' AS table_name, 'id_client' AS colonne, id_commande AS cle, id_client AS valeur FROM commandes WHERE NOT (id_client IS NULL OR lower(trim(id_client, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND CASE WHEN regexp_full_match(trim(id_client, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '-?[0-9]+') THEN TRY_CAST(trim(id_client, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS BIGINT) END IS NULL
UNION ALL
SELECT 'commandes' AS table_name, 'date_commande' AS colonne, id_commande AS cle, date_commande AS valeur FROM commandes WHERE NOT (date_commande IS NULL OR lower(trim(date_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND COALESCE(try_strptime(trim(date_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(date_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%Y-%m-%d'), try_strptime(trim(date_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%d/%m/%Y %H:%M:%S'), try_strptime(trim(date_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%d/%m/%Y %H:%M'), try_strptime(trim(date_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%d/%m/%Y'), try_strptime(trim(date_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%m-%d-%Y %H:%M:%S'), try_strptime(trim(date_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%m-%d-%Y %H:%M'), try_strptime(trim(date_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '%m-%d-%Y')) IS NULL
UNION ALL
SELECT 'lignes_commande' AS table_name, 'id_ligne' AS colonne, id_ligne AS cle, id_ligne AS valeur FROM lignes_commande WHERE NOT (id_ligne IS NULL OR lower(trim(id_ligne, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND CASE WHEN regexp_full_match(trim(id_ligne, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '-?[0-9]+') THEN TRY_CAST(trim(id_ligne, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS BIGINT) END IS NULL
UNION ALL
SELECT 'lignes_commande' AS table_name, 'id_commande' AS colonne, id_ligne AS cle, id_commande AS valeur FROM lignes_commande WHERE NOT (id_commande IS NULL OR lower(trim(id_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND CASE WHEN regexp_full_match(trim(id_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '-?[0-9]+') THEN TRY_CAST(trim(id_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS BIGINT) END IS NULL
UNION ALL
SELECT 'lignes_commande' AS table_name, 'id_produit' AS colonne, id_ligne AS cle, id_produit AS valeur FROM lignes_commande WHERE NOT (id_produit IS NULL OR lower(trim(id_produit, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND CASE WHEN regexp_full_match(trim(id_produit, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '-?[0-9]+') THEN TRY_CAST(trim(id_produit, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS BIGINT) END IS NULL
UNION ALL
SELECT 'lignes_commande' AS table_name, 'quantite' AS colonne, id_ligne AS cle, quantite AS valeur FROM lignes_commande WHERE NOT (quantite IS NULL OR lower(trim(quantite, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND CASE WHEN regexp_full_match(trim(quantite, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '-?[0-9]+') THEN TRY_CAST(trim(quantite, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS BIGINT) END IS NULL
UNION ALL
SELECT 'paiements' AS table_name, 'id_paiement' AS colonne, id_paiement AS cle, id_paiement AS valeur FROM paiements WHERE NOT (id_paiement IS NULL OR lower(trim(id_paiement, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND CASE WHEN regexp_full_match(trim(id_paiement, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '-?[0-9]+') THEN TRY_CAST(trim(id_paiement, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS BIGINT) END IS NULL
UNION ALL
SELECT 'paiements' AS table_name, 'id_commande' AS colonne, id_paiement AS cle, id_commande AS valeur FROM paiements WHERE NOT (id_commande IS NULL OR lower(trim(id_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND CASE WHEN regexp_full_match(trim(id_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '-?[0-9]+') THEN TRY_CAST(trim(id_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS BIGINT) END IS NULL
UNION ALL
SELECT 'paiements' AS table_name, 'montant' AS colonne, id_paiement AS cle, montant AS valeur FROM paiements WHERE NOT (montant IS NULL OR lower(trim(montant, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) AND CASE WHEN regexp_full_match(trim(montant, ' ' || chr(9) || chr(13) || chr(10) || chr(160)), '-?[0-9]+') THEN TRY_CAST(trim(montant, ' ' || chr(9) || chr(13) || chr(10) || chr(160)) AS BIGINT) END IS NULL
