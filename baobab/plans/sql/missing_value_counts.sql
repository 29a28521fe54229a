
SELECT 'clients_brut' AS table_name, 'id_client' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (id_client IS NULL OR lower(trim(id_client, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM clients_brut
UNION ALL
SELECT 'clients_brut' AS table_name, 'email' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (email IS NULL OR lower(trim(email, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM clients_brut
UNION ALL
SELECT 'clients_brut' AS table_name, 'prenom' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (prenom IS NULL OR lower(trim(prenom, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM clients_brut
UNION ALL
SELECT 'clients_brut' AS table_name, 'nom' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (nom IS NULL OR lower(trim(nom, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM clients_brut
UNION ALL
SELECT 'clients_brut' AS table_name, 'ville' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (ville IS NULL OR lower(trim(ville, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM clients_brut
UNION ALL
SELECT 'clients_brut' AS table_name, 'pays' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (pays IS NULL OR lower(trim(pays, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM clients_brut
UNION ALL
SELECT 'clients_brut' AS table_name, 'date_inscription' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (date_inscription IS NULL OR lower(trim(date_inscription, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM clients_brut
UNION ALL
SELECT 'clients_brut' AS table_name, 'telephone' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (telephone IS NULL OR lower(trim(telephone, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM clients_brut
UNION ALL
SELECT 'produits' AS table_name, 'id_produit' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (id_produit IS NULL OR lower(trim(id_produit, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM produits
UNION ALL
SELECT 'produits' AS table_name, 'nom_produit' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (nom_produit IS NULL OR lower(trim(nom_produit, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM produits
UNION ALL
SELECT 'produits' AS table_name, 'categorie' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (categorie IS NULL OR lower(trim(categorie, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM produits
UNION ALL
SELECT 'produits' AS table_name, 'prix_unitaire' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (prix_unitaire IS NULL OR lower(trim(prix_unitaire, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM produits
UNION ALL
SELECT 'produits' AS table_name, 'cout_unitaire' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (cout_unitaire IS NULL OR lower(trim(cout_unitaire, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM produits
UNION ALL
SELECT 'produits' AS table_name, 'statut' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (statut IS NULL OR lower(trim(statut, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM produits
UNION ALL
SELECT 'commandes' AS table_name, 'id_commande' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (id_commande IS NULL OR lower(trim(id_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM commandes
UNION ALL
SELECT 'commandes' AS table_name, 'id_client' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (id_client IS NULL OR lower(trim(id_client, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM commandes
UNION ALL
SELECT 'commandes' AS table_name, 'date_commande' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (date_commande IS NULL OR lower(trim(date_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM commandes
UNION ALL
SELECT 'commandes' AS table_name, 'statut' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (statut IS NULL OR lower(trim(statut, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM commandes
UNION ALL
SELECT 'commandes' AS table_name, 'canal' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (canal IS NULL OR lower(trim(canal, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM commandes
UNION ALL
SELECT 'lignes_commande' AS table_name, 'id_ligne' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (id_ligne IS NULL OR lower(trim(id_ligne, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM lignes_commande
UNION ALL
SELECT 'lignes_commande' AS table_name, 'id_commande' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (id_commande IS NULL OR lower(trim(id_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM lignes_commande
UNION ALL
SELECT 'lignes_commande' AS table_name, 'id_produit' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (id_produit IS NULL OR lower(trim(id_produit, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM lignes_commande
UNION ALL
SELECT 'lignes_commande' AS table_name, 'quantite' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (quantite IS NULL OR lower(trim(quantite, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM lignes_commande
UNION ALL
SELECT 'paiements' AS table_name, 'id_paiement' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (id_paiement IS NULL OR lower(trim(id_paiement, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM paiements
UNION ALL
SELECT 'paiements' AS table_name, 'id_commande' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (id_commande IS NULL OR lower(trim(id_commande, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM paiements
UNION ALL
SELECT 'paiements' AS table_name, 'montant' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (montant IS NULL OR lower(trim(montant, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM paiements
UNION ALL
SELECT 'paiements' AS table_name, 'methode' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (methode IS NULL OR lower(trim(methode, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM paiements
UNION ALL
SELECT 'paiements' AS table_name, 'statut_paiement' AS colonne, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(*) FILTER (WHERE (statut_paiement IS NULL OR lower(trim(statut_paiement, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan'))) AS BIGINT) AS nb_manquants FROM paiements
