
SELECT 'clients_brut' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes FROM clients_brut
UNION ALL
SELECT 'produits' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes FROM produits
UNION ALL
SELECT 'commandes' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes FROM commandes
UNION ALL
SELECT 'lignes_commande' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes FROM lignes_commande
UNION ALL
SELECT 'paiements' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes FROM paiements
UNION ALL
SELECT 'clients_maj' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes FROM clients_maj
UNION ALL
SELECT 'produits_maj' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes FROM produits_maj
UNION ALL
SELECT 'commandes_maj' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes FROM commandes_maj
UNION ALL
SELECT 'lignes_maj' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes FROM lignes_maj
UNION ALL
SELECT 'paiements_maj' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes FROM paiements_maj
