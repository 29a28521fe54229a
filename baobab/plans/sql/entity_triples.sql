, per_customer AS (
    SELECT id_client, CAST(count(DISTINCT id_commande) AS BIGINT) AS nb_commandes,
           CAST(sum(montant_ligne) AS BIGINT) AS ca_total, max(jour_commande) AS derniere_commande
    FROM ventes_officielles GROUP BY id_client
),
ref AS (SELECT max(derniere_commande) AS date_ref FROM per_customer),
rfm AS (
    SELECT p.id_client, d.nom_complet, d.pays, d.date_inscription, p.nb_commandes, p.ca_total, p.derniere_commande,
           CAST(date_diff('day', p.derniere_commande, ref.date_ref) AS BIGINT) AS jours_inactivite,
           CAST(date_diff('day', d.date_inscription, ref.date_ref) AS BIGINT) AS anciennete_jours
    FROM per_customer p JOIN dim_clients d ON p.id_client = d.id_client, ref
),
per_product AS (
    SELECT id_produit, CAST(sum(quantite) AS BIGINT) AS quantite_vendue, CAST(count(DISTINCT id_commande) AS BIGINT) AS nb_commandes,
           CAST(sum(montant_ligne) AS BIGINT) AS ca_total, CAST(sum(marge_ligne) AS BIGINT) AS marge_total
    FROM ventes_officielles GROUP BY id_produit
),
perf0 AS (
    SELECT d.id_produit, d.nom_produit, d.categorie, d.statut,
           COALESCE(p.quantite_vendue, 0) AS quantite_vendue, COALESCE(p.nb_commandes, 0) AS nb_commandes,
           COALESCE(p.ca_total, 0) AS ca_total, COALESCE(p.marge_total, 0) AS marge_total
    FROM dim_produits d LEFT JOIN per_product p ON d.id_produit = p.id_produit
),
perf AS (
    SELECT *, CASE WHEN ca_total > 0
                   THEN sign(marge_total) * ((2 * abs(CAST(marge_total AS HUGEINT) * 1000) + ca_total) // (2 * ca_total)) / 10.0
                   ELSE 0.0 END AS taux_marge_pct
    FROM perf0
),
client_labels AS (
    SELECT id_client, CASE
        WHEN id_client = -1 THEN 'ClientNonIdentifie'
        WHEN ca_total >= 500000 AND nb_commandes >= 8 THEN 'ClientVIP'
        WHEN ca_total >= 300000 AND jours_inactivite > 365 THEN 'ClientARisque'
        WHEN anciennete_jours <= 180 AND nb_commandes <= 2 THEN 'NouveauClient'
        ELSE 'ClientStandard' END AS label
    FROM rfm
),
product_labels AS (
    SELECT id_produit, CASE
        WHEN ca_total >= 15000000 AND taux_marge_pct >= 45 THEN 'ProduitStar'
        WHEN taux_marge_pct < 35 THEN 'ProduitMargeFaible'
        ELSE 'ProduitStandard' END AS label
    FROM perf WHERE id_produit IS NOT NULL
),
decisions AS (
    SELECT 'Client' AS entity_type, id_client AS entity_id, label FROM client_labels
    UNION ALL
    SELECT 'Produit', id_produit, label FROM product_labels
),
entity AS (
    SELECT 'http://baobab.example/boutique#client_' || CAST(id_client AS VARCHAR) AS s, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS p, 'http://baobab.example/boutique#Client' AS o, true AS is_iri, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(NULL AS DECIMAL(38, 6)) AS o_num FROM rfm
    UNION ALL SELECT 'http://baobab.example/boutique#client_' || CAST(id_client AS VARCHAR) AS s, 'http://baobab.example/boutique#aIdClient' AS p, CAST(id_client AS VARCHAR) AS o, false AS is_iri, 'http://www.w3.org/2001/XMLSchema#integer' AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(id_client AS DECIMAL(38, 6)) AS o_num FROM rfm
    UNION ALL SELECT 'http://baobab.example/boutique#client_' || CAST(id_client AS VARCHAR) AS s, 'http://baobab.example/boutique#aCaTotal' AS p, CAST(ca_total AS VARCHAR) AS o, false AS is_iri, 'http://www.w3.org/2001/XMLSchema#decimal' AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(ca_total AS DECIMAL(38, 6)) AS o_num FROM rfm
    UNION ALL SELECT 'http://baobab.example/boutique#client_' || CAST(id_client AS VARCHAR) AS s, 'http://baobab.example/boutique#aNbCommandes' AS p, CAST(nb_commandes AS VARCHAR) AS o, false AS is_iri, 'http://www.w3.org/2001/XMLSchema#integer' AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(nb_commandes AS DECIMAL(38, 6)) AS o_num FROM rfm
    UNION ALL SELECT 'http://baobab.example/boutique#client_' || CAST(id_client AS VARCHAR) AS s, 'http://baobab.example/boutique#aNomClient' AS p, nom_complet AS o, false AS is_iri, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(NULL AS DECIMAL(38, 6)) AS o_num FROM rfm
    UNION ALL SELECT 'http://baobab.example/boutique#client_' || CAST(id_client AS VARCHAR) AS s, 'http://baobab.example/boutique#aJoursInactivite' AS p, CAST(jours_inactivite AS VARCHAR) AS o, false AS is_iri, 'http://www.w3.org/2001/XMLSchema#integer' AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(jours_inactivite AS DECIMAL(38, 6)) AS o_num FROM rfm
    UNION ALL SELECT 'http://baobab.example/boutique#client_' || CAST(id_client AS VARCHAR) AS s, 'http://baobab.example/boutique#aAncienneteJours' AS p, CAST(anciennete_jours AS VARCHAR) AS o, false AS is_iri, 'http://www.w3.org/2001/XMLSchema#integer' AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(anciennete_jours AS DECIMAL(38, 6)) AS o_num FROM rfm
    UNION ALL SELECT 'http://baobab.example/boutique#produit_' || CAST(id_produit AS VARCHAR) AS s, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS p, 'http://baobab.example/boutique#Produit' AS o, true AS is_iri, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(NULL AS DECIMAL(38, 6)) AS o_num FROM perf WHERE id_produit IS NOT NULL
    UNION ALL SELECT 'http://baobab.example/boutique#produit_' || CAST(id_produit AS VARCHAR) AS s, 'http://baobab.example/boutique#aCaProduit' AS p, CAST(ca_total AS VARCHAR) AS o, false AS is_iri, 'http://www.w3.org/2001/XMLSchema#decimal' AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(ca_total AS DECIMAL(38, 6)) AS o_num FROM perf WHERE id_produit IS NOT NULL
    UNION ALL SELECT 'http://baobab.example/boutique#produit_' || CAST(id_produit AS VARCHAR) AS s, 'http://baobab.example/boutique#aTauxMarge' AS p, CAST(CAST(taux_marge_pct AS DECIMAL(38, 1)) AS VARCHAR) AS o, false AS is_iri, 'http://www.w3.org/2001/XMLSchema#decimal' AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(taux_marge_pct AS DECIMAL(38, 6)) AS o_num FROM perf WHERE id_produit IS NOT NULL
    UNION ALL SELECT 'http://baobab.example/boutique#produit_' || CAST(id_produit AS VARCHAR) AS s, 'http://baobab.example/boutique#aQuantiteVendue' AS p, CAST(quantite_vendue AS VARCHAR) AS o, false AS is_iri, 'http://www.w3.org/2001/XMLSchema#integer' AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(quantite_vendue AS DECIMAL(38, 6)) AS o_num FROM perf WHERE id_produit IS NOT NULL
    UNION ALL SELECT 'http://baobab.example/boutique#produit_' || CAST(id_produit AS VARCHAR) AS s, 'http://baobab.example/boutique#aNomProduit' AS p, nom_produit AS o, false AS is_iri, 'http://www.w3.org/2001/XMLSchema#string' AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(NULL AS DECIMAL(38, 6)) AS o_num FROM perf WHERE id_produit IS NOT NULL
    UNION ALL SELECT 'http://baobab.example/boutique#vente_' || CAST(id_ligne AS VARCHAR) AS s, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS p, 'http://baobab.example/boutique#Vente' AS o, true AS is_iri, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(NULL AS DECIMAL(38, 6)) AS o_num FROM ventes_officielles
    UNION ALL SELECT 'http://baobab.example/boutique#vente_' || CAST(id_ligne AS VARCHAR) AS s, 'http://baobab.example/boutique#aMontantVente' AS p, CAST(montant_ligne AS VARCHAR) AS o, false AS is_iri, 'http://www.w3.org/2001/XMLSchema#decimal' AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(montant_ligne AS DECIMAL(38, 6)) AS o_num FROM ventes_officielles
    UNION ALL SELECT 'http://baobab.example/boutique#vente_' || CAST(id_ligne AS VARCHAR) AS s, 'http://baobab.example/boutique#aMargeVente' AS p, CAST(marge_ligne AS VARCHAR) AS o, false AS is_iri, 'http://www.w3.org/2001/XMLSchema#decimal' AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(marge_ligne AS DECIMAL(38, 6)) AS o_num FROM ventes_officielles
    UNION ALL SELECT 'http://baobab.example/boutique#vente_' || CAST(id_ligne AS VARCHAR) AS s, 'http://baobab.example/boutique#aDateVente' AS p, strftime(jour_commande, '%Y-%m-%d') AS o, false AS is_iri, 'http://www.w3.org/2001/XMLSchema#date' AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(NULL AS DECIMAL(38, 6)) AS o_num FROM ventes_officielles
    UNION ALL SELECT 'http://baobab.example/boutique#vente_' || CAST(id_ligne AS VARCHAR) AS s, 'http://baobab.example/boutique#aPourClient' AS p, 'http://baobab.example/boutique#client_' || CAST(id_client AS VARCHAR) AS o, true AS is_iri, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(NULL AS DECIMAL(38, 6)) AS o_num FROM ventes_officielles
    UNION ALL SELECT 'http://baobab.example/boutique#vente_' || CAST(id_ligne AS VARCHAR) AS s, 'http://baobab.example/boutique#aPourProduit' AS p, 'http://baobab.example/boutique#produit_' || CAST(id_produit AS VARCHAR) AS o, true AS is_iri, CAST(NULL AS VARCHAR) AS datatype, CAST(NULL AS VARCHAR) AS lang, CAST(NULL AS DECIMAL(38, 6)) AS o_num FROM ventes_officielles
)
SELECT DISTINCT * FROM entity WHERE s IS NOT NULL AND o IS NOT NULL
