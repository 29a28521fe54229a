-- Shared staging layer, written independently in DuckDB SQL, used as the
-- reference answer for the Spark plans. Every query file continues this WITH.
-- Raw tables are visible as views named after the extracts.
WITH
ws AS (SELECT ' ' || chr(9) || chr(13) || chr(10) || chr(160) AS w),
t_clients AS (
    SELECT trim(id_client, w) AS id_client, trim(email, w) AS email, trim(prenom, w) AS prenom,
           trim(nom, w) AS nom, trim(ville, w) AS ville, trim(pays, w) AS pays,
           trim(date_inscription, w) AS date_inscription, trim(telephone, w) AS telephone
    FROM clients_brut, ws
),
typed_clients AS (
    SELECT
        CASE WHEN regexp_full_match(id_client, '-?[0-9]+') THEN TRY_CAST(id_client AS BIGINT) END AS id_client,
        lower(email) AS email,
        upper(substr(prenom, 1, 1)) || lower(substr(prenom, 2)) AS prenom,
        upper(nom) AS nom,
        (upper(substr(prenom, 1, 1)) || lower(substr(prenom, 2))) || ' ' || upper(nom) AS nom_complet,
        lower(ville) AS ville,
        CASE
            WHEN lower(pays) IN ('ci', 'cote d''ivoire', 'côte d''ivoire') THEN 'Côte d''Ivoire'
            WHEN lower(pays) IN ('sn', 'senegal', 'sénégal') THEN 'Sénégal'
            WHEN lower(pays) IN ('fr', 'france') THEN 'France'
            WHEN lower(pays) IN ('ml', 'mali') THEN 'Mali'
            ELSE pays
        END AS pays,
        CAST(COALESCE(
            try_strptime(date_inscription, '%Y-%m-%d %H:%M:%S'), try_strptime(date_inscription, '%Y-%m-%d'),
            try_strptime(date_inscription, '%d/%m/%Y %H:%M:%S'), try_strptime(date_inscription, '%d/%m/%Y %H:%M'),
            try_strptime(date_inscription, '%d/%m/%Y'), try_strptime(date_inscription, '%m-%d-%Y %H:%M:%S'),
            try_strptime(date_inscription, '%m-%d-%Y %H:%M'), try_strptime(date_inscription, '%m-%d-%Y')) AS DATE) AS date_inscription,
        NULLIF(telephone, '') AS telephone,
        id_client IS NULL OR lower(id_client) IN ('', 'nan') AS is_missing_id_client,
        email IS NULL OR lower(email) IN ('', 'nan') AS is_missing_email,
        prenom IS NULL OR lower(prenom) IN ('', 'nan') AS is_missing_prenom,
        nom IS NULL OR lower(nom) IN ('', 'nan') AS is_missing_nom,
        ville IS NULL OR lower(ville) IN ('', 'nan') AS is_missing_ville,
        pays IS NULL OR lower(pays) IN ('', 'nan') AS is_missing_pays,
        date_inscription IS NULL OR lower(date_inscription) IN ('', 'nan') AS is_missing_date_inscription,
        telephone IS NULL OR lower(telephone) IN ('', 'nan') AS is_missing_telephone
    FROM t_clients
),
stg_clients AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY email
            ORDER BY date_inscription NULLS FIRST, id_client NULLS FIRST, prenom NULLS FIRST, nom NULLS FIRST,
                     nom_complet NULLS FIRST, ville NULLS FIRST, pays NULLS FIRST, telephone NULLS FIRST
        ) AS rn
        FROM typed_clients
    ) WHERE rn = 1
),
int_correspondance_clients AS (
    SELECT DISTINCT r.id_client, s.id_client AS id_client_valide
    FROM typed_clients r JOIN stg_clients s ON r.email = s.email
),
t_produits AS (
    SELECT trim(id_produit, w) AS id_produit, trim(nom_produit, w) AS nom_produit, trim(categorie, w) AS categorie,
           trim(prix_unitaire, w) AS prix_unitaire, trim(cout_unitaire, w) AS cout_unitaire, trim(statut, w) AS statut
    FROM produits, ws
),
stg_produits AS (
    SELECT
        CASE WHEN regexp_full_match(id_produit, '-?[0-9]+') THEN TRY_CAST(id_produit AS BIGINT) END AS id_produit,
        nom_produit,
        NULLIF(categorie, '') AS categorie,
        CASE WHEN regexp_full_match(split_part(prix_unitaire, ' ', 1), '-?[0-9]+') THEN TRY_CAST(split_part(prix_unitaire, ' ', 1) AS BIGINT) END AS prix_unitaire,
        CASE WHEN regexp_full_match(split_part(cout_unitaire, ' ', 1), '-?[0-9]+') THEN TRY_CAST(split_part(cout_unitaire, ' ', 1) AS BIGINT) END AS cout_unitaire,
        lower(statut) AS statut,
        id_produit IS NULL OR lower(id_produit) IN ('', 'nan') AS is_missing_id_produit,
        nom_produit IS NULL OR lower(nom_produit) IN ('', 'nan') AS is_missing_nom_produit,
        categorie IS NULL OR lower(categorie) IN ('', 'nan') AS is_missing_categorie,
        prix_unitaire IS NULL OR lower(prix_unitaire) IN ('', 'nan') AS is_missing_prix_unitaire,
        cout_unitaire IS NULL OR lower(cout_unitaire) IN ('', 'nan') AS is_missing_cout_unitaire,
        statut IS NULL OR lower(statut) IN ('', 'nan') AS is_missing_statut
    FROM t_produits
),
t_commandes AS (
    SELECT trim(id_commande, w) AS id_commande, trim(id_client, w) AS id_client, trim(date_commande, w) AS date_commande,
           trim(statut, w) AS statut, trim(canal, w) AS canal
    FROM commandes, ws
),
stg_commandes AS (
    SELECT
        CASE WHEN regexp_full_match(id_commande, '-?[0-9]+') THEN TRY_CAST(id_commande AS BIGINT) END AS id_commande,
        CASE WHEN regexp_full_match(id_client, '-?[0-9]+') THEN TRY_CAST(id_client AS BIGINT) END AS id_client,
        COALESCE(
            try_strptime(date_commande, '%Y-%m-%d %H:%M:%S'), try_strptime(date_commande, '%Y-%m-%d'),
            try_strptime(date_commande, '%d/%m/%Y %H:%M:%S'), try_strptime(date_commande, '%d/%m/%Y %H:%M'),
            try_strptime(date_commande, '%d/%m/%Y'), try_strptime(date_commande, '%m-%d-%Y %H:%M:%S'),
            try_strptime(date_commande, '%m-%d-%Y %H:%M'), try_strptime(date_commande, '%m-%d-%Y')) AS date_commande,
        lower(statut) AS statut,
        lower(canal) AS canal,
        id_commande IS NULL OR lower(id_commande) IN ('', 'nan') AS is_missing_id_commande,
        id_client IS NULL OR lower(id_client) IN ('', 'nan') AS is_missing_id_client,
        date_commande IS NULL OR lower(date_commande) IN ('', 'nan') AS is_missing_date_commande,
        statut IS NULL OR lower(statut) IN ('', 'nan') AS is_missing_statut,
        canal IS NULL OR lower(canal) IN ('', 'nan') AS is_missing_canal
    FROM t_commandes
),
t_lignes AS (
    SELECT trim(id_ligne, w) AS id_ligne, trim(id_commande, w) AS id_commande, trim(id_produit, w) AS id_produit,
           trim(quantite, w) AS quantite
    FROM lignes_commande, ws
),
stg_lignes_commandes AS (
    SELECT
        CASE WHEN regexp_full_match(id_ligne, '-?[0-9]+') THEN TRY_CAST(id_ligne AS BIGINT) END AS id_ligne,
        CASE WHEN regexp_full_match(id_commande, '-?[0-9]+') THEN TRY_CAST(id_commande AS BIGINT) END AS id_commande,
        CASE WHEN regexp_full_match(id_produit, '-?[0-9]+') THEN TRY_CAST(id_produit AS BIGINT) END AS id_produit,
        CASE WHEN regexp_full_match(quantite, '-?[0-9]+') THEN TRY_CAST(quantite AS BIGINT) END AS quantite,
        id_ligne IS NULL OR lower(id_ligne) IN ('', 'nan') AS is_missing_id_ligne,
        id_commande IS NULL OR lower(id_commande) IN ('', 'nan') AS is_missing_id_commande,
        id_produit IS NULL OR lower(id_produit) IN ('', 'nan') AS is_missing_id_produit,
        quantite IS NULL OR lower(quantite) IN ('', 'nan') AS is_missing_quantite
    FROM t_lignes
),
t_paiements AS (
    SELECT trim(id_paiement, w) AS id_paiement, trim(id_commande, w) AS id_commande, trim(montant, w) AS montant,
           trim(methode, w) AS methode, trim(statut_paiement, w) AS statut_paiement
    FROM paiements, ws
),
typed_paiements AS (
    SELECT
        CASE WHEN regexp_full_match(id_paiement, '-?[0-9]+') THEN TRY_CAST(id_paiement AS BIGINT) END AS id_paiement,
        CASE WHEN regexp_full_match(id_commande, '-?[0-9]+') THEN TRY_CAST(id_commande AS BIGINT) END AS id_commande,
        CASE WHEN regexp_full_match(montant, '-?[0-9]+') THEN TRY_CAST(montant AS BIGINT) END AS montant,
        replace(lower(methode), ' ', '_') AS methode,
        lower(statut_paiement) AS statut_paiement,
        id_paiement IS NULL OR lower(id_paiement) IN ('', 'nan') AS is_missing_id_paiement,
        id_commande IS NULL OR lower(id_commande) IN ('', 'nan') AS is_missing_id_commande,
        montant IS NULL OR lower(montant) IN ('', 'nan') AS is_missing_montant,
        methode IS NULL OR lower(methode) IN ('', 'nan') AS is_missing_methode,
        statut_paiement IS NULL OR lower(statut_paiement) IN ('', 'nan') AS is_missing_statut_paiement
    FROM t_paiements
),
ranked_paiements AS (
    SELECT *, row_number() OVER (PARTITION BY id_commande, statut_paiement ORDER BY id_paiement NULLS FIRST) AS rang
    FROM typed_paiements
),
stg_paiements AS (
    SELECT id_paiement, id_commande, montant, methode, statut_paiement,
           CAST(CASE WHEN statut_paiement = 'reussi' THEN 1 ELSE 0 END AS BIGINT) AS est_reussi,
           CAST(CASE WHEN statut_paiement = 'reussi' AND rang = 1 THEN 1 ELSE 0 END AS BIGINT) AS vrai_reussi,
           CAST(CASE WHEN statut_paiement = 'reussi' AND rang > 1 THEN 1 ELSE 0 END AS BIGINT) AS est_doublon,
           is_missing_id_paiement, is_missing_id_commande, is_missing_montant, is_missing_methode, is_missing_statut_paiement
    FROM ranked_paiements
    WHERE id_paiement IS NOT NULL
),
dim_clients AS (
    SELECT id_client, nom_complet, ville, pays, date_inscription FROM stg_clients
    UNION ALL
    SELECT CAST(-1 AS BIGINT), 'Client inconnu', NULL, NULL, NULL
),
dim_produits AS (
    SELECT id_produit, nom_produit, COALESCE(categorie, 'Non catégorisé') AS categorie,
           prix_unitaire, cout_unitaire, statut
    FROM stg_produits
),
dim_calendrier AS (
    SELECT CAST(d AS DATE) AS jour,
           CAST(year(d) AS BIGINT) AS annee,
           CAST(month(d) AS BIGINT) AS numero_mois,
           ['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre',
            'Octobre', 'Novembre', 'Décembre'][month(d)] AS nom_mois,
           strftime(d, '%Y-%m') AS annee_mois,
           CAST(isodow(d) AS BIGINT) AS numero_jour_semaine,
           ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(d)] AS nom_jour,
           isodow(d) IN (6, 7) AS est_weekend
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS g(d)
),
map_one AS (
    SELECT id_client, min(id_client_valide) AS id_client_valide
    FROM int_correspondance_clients WHERE id_client IS NOT NULL GROUP BY id_client
),
orders_once AS (
    SELECT DISTINCT id_commande, id_client, date_commande, statut, canal FROM stg_commandes
),
orders_resolved AS (
    SELECT o.id_commande, COALESCE(m.id_client_valide, -1) AS id_client, o.date_commande,
           CAST(o.date_commande AS DATE) AS jour_commande, o.statut, o.canal
    FROM orders_once o LEFT JOIN map_one m ON o.id_client = m.id_client
),
lines_once AS (
    SELECT DISTINCT id_ligne, id_commande, id_produit, quantite FROM stg_lignes_commandes
),
fait_ventes AS (
    SELECT l.id_ligne, l.id_commande, o.id_client, l.id_produit, o.jour_commande,
           o.date_commande AS date_commande_chargement, o.statut, o.canal, l.quantite,
           l.quantite * p.prix_unitaire AS montant_ligne,
           l.quantite * p.cout_unitaire AS cout_ligne,
           l.quantite * (p.prix_unitaire - p.cout_unitaire) AS marge_ligne
    FROM lines_once l
    JOIN orders_resolved o ON l.id_commande = o.id_commande
    JOIN stg_produits p ON l.id_produit = p.id_produit
),
ventes_officielles AS (
    SELECT * FROM fait_ventes WHERE statut IS NOT NULL AND statut NOT IN ('annulee', 'retournee')
),
typed_paiements_once AS (
    SELECT DISTINCT * FROM typed_paiements
),
ranked_paiements_once AS (
    SELECT *, row_number() OVER (PARTITION BY id_commande, statut_paiement ORDER BY id_paiement NULLS FIRST) AS rang
    FROM typed_paiements_once
),
paiements_once AS (
    SELECT id_paiement, id_commande, montant, methode, statut_paiement,
           CAST(CASE WHEN statut_paiement = 'reussi' THEN 1 ELSE 0 END AS BIGINT) AS est_reussi,
           CAST(CASE WHEN statut_paiement = 'reussi' AND rang = 1 THEN 1 ELSE 0 END AS BIGINT) AS vrai_reussi,
           CAST(CASE WHEN statut_paiement = 'reussi' AND rang > 1 THEN 1 ELSE 0 END AS BIGINT) AS est_doublon
    FROM ranked_paiements_once
    WHERE id_paiement IS NOT NULL
),
fait_paiements AS (
    SELECT p.id_paiement, p.id_commande, o.id_client, o.jour_commande, o.canal, p.methode, p.statut_paiement,
           p.est_reussi, p.vrai_reussi, p.est_doublon, p.montant, o.date_commande AS date_commande_chargement
    FROM paiements_once p JOIN orders_resolved o ON p.id_commande = o.id_commande
)
