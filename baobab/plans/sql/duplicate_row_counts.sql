
SELECT 'clients_brut' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM clients_brut)) AS BIGINT) AS nb_distinctes, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clients_brut)) AS BIGINT) AS nb_doublons FROM clients_brut
UNION ALL
SELECT 'produits' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM produits)) AS BIGINT) AS nb_distinctes, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM produits)) AS BIGINT) AS nb_doublons FROM produits
UNION ALL
SELECT 'commandes' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM commandes)) AS BIGINT) AS nb_distinctes, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM commandes)) AS BIGINT) AS nb_doublons FROM commandes
UNION ALL
SELECT 'lignes_commande' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM lignes_commande)) AS BIGINT) AS nb_distinctes, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lignes_commande)) AS BIGINT) AS nb_doublons FROM lignes_commande
UNION ALL
SELECT 'paiements' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM paiements)) AS BIGINT) AS nb_distinctes, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM paiements)) AS BIGINT) AS nb_doublons FROM paiements
UNION ALL
SELECT 'clients_maj' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM clients_maj)) AS BIGINT) AS nb_distinctes, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clients_maj)) AS BIGINT) AS nb_doublons FROM clients_maj
UNION ALL
SELECT 'produits_maj' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM produits_maj)) AS BIGINT) AS nb_distinctes, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM produits_maj)) AS BIGINT) AS nb_doublons FROM produits_maj
UNION ALL
SELECT 'commandes_maj' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM commandes_maj)) AS BIGINT) AS nb_distinctes, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM commandes_maj)) AS BIGINT) AS nb_doublons FROM commandes_maj
UNION ALL
SELECT 'lignes_maj' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM lignes_maj)) AS BIGINT) AS nb_distinctes, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lignes_maj)) AS BIGINT) AS nb_doublons FROM lignes_maj
UNION ALL
SELECT 'paiements_maj' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM paiements_maj)) AS BIGINT) AS nb_distinctes, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM paiements_maj)) AS BIGINT) AS nb_doublons FROM paiements_maj
