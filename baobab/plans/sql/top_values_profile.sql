, cells AS (
    SELECT 'clients_brut' AS table_name, 'id_client' AS colonne, id_client AS valeur FROM clients_brut
    UNION ALL SELECT 'clients_brut' AS table_name, 'email' AS colonne, email AS valeur FROM clients_brut
    UNION ALL SELECT 'clients_brut' AS table_name, 'prenom' AS colonne, prenom AS valeur FROM clients_brut
    UNION ALL SELECT 'clients_brut' AS table_name, 'nom' AS colonne, nom AS valeur FROM clients_brut
    UNION ALL SELECT 'clients_brut' AS table_name, 'ville' AS colonne, ville AS valeur FROM clients_brut
    UNION ALL SELECT 'clients_brut' AS table_name, 'pays' AS colonne, pays AS valeur FROM clients_brut
    UNION ALL SELECT 'clients_brut' AS table_name, 'date_inscription' AS colonne, date_inscription AS valeur FROM clients_brut
    UNION ALL SELECT 'clients_brut' AS table_name, 'telephone' AS colonne, telephone AS valeur FROM clients_brut
    UNION ALL SELECT 'produits' AS table_name, 'id_produit' AS colonne, id_produit AS valeur FROM produits
    UNION ALL SELECT 'produits' AS table_name, 'nom_produit' AS colonne, nom_produit AS valeur FROM produits
    UNION ALL SELECT 'produits' AS table_name, 'categorie' AS colonne, categorie AS valeur FROM produits
    UNION ALL SELECT 'produits' AS table_name, 'prix_unitaire' AS colonne, prix_unitaire AS valeur FROM produits
    UNION ALL SELECT 'produits' AS table_name, 'cout_unitaire' AS colonne, cout_unitaire AS valeur FROM produits
    UNION ALL SELECT 'produits' AS table_name, 'statut' AS colonne, statut AS valeur FROM produits
    UNION ALL SELECT 'commandes' AS table_name, 'id_commande' AS colonne, id_commande AS valeur FROM commandes
    UNION ALL SELECT 'commandes' AS table_name, 'id_client' AS colonne, id_client AS valeur FROM commandes
    UNION ALL SELECT 'commandes' AS table_name, 'date_commande' AS colonne, date_commande AS valeur FROM commandes
    UNION ALL SELECT 'commandes' AS table_name, 'statut' AS colonne, statut AS valeur FROM commandes
    UNION ALL SELECT 'commandes' AS table_name, 'canal' AS colonne, canal AS valeur FROM commandes
    UNION ALL SELECT 'lignes_commande' AS table_name, 'id_ligne' AS colonne, id_ligne AS valeur FROM lignes_commande
    UNION ALL SELECT 'lignes_commande' AS table_name, 'id_commande' AS colonne, id_commande AS valeur FROM lignes_commande
    UNION ALL SELECT 'lignes_commande' AS table_name, 'id_produit' AS colonne, id_produit AS valeur FROM lignes_commande
    UNION ALL SELECT 'lignes_commande' AS table_name, 'quantite' AS colonne, quantite AS valeur FROM lignes_commande
    UNION ALL SELECT 'paiements' AS table_name, 'id_paiement' AS colonne, id_paiement AS valeur FROM paiements
    UNION ALL SELECT 'paiements' AS table_name, 'id_commande' AS colonne, id_commande AS valeur FROM paiements
    UNION ALL SELECT 'paiements' AS table_name, 'montant' AS colonne, montant AS valeur FROM paiements
    UNION ALL SELECT 'paiements' AS table_name, 'methode' AS colonne, methode AS valeur FROM paiements
    UNION ALL SELECT 'paiements' AS table_name, 'statut_paiement' AS colonne, statut_paiement AS valeur FROM paiements
),
counted AS (
    SELECT table_name, colonne, valeur, CAST(count(*) AS BIGINT) AS occurrences
    FROM cells WHERE NOT (valeur IS NULL OR lower(trim(valeur, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) IN ('', 'nan')) GROUP BY table_name, colonne, valeur
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY table_name, colonne ORDER BY occurrences DESC, valeur COLLATE "C" ASC) AS BIGINT) AS rang
    FROM counted
)
SELECT table_name, colonne, rang, valeur, occurrences FROM ranked WHERE rang <= 10
