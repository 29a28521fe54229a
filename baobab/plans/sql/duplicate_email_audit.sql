, e AS (SELECT *, lower(trim(email, ' ' || chr(9) || chr(13) || chr(10) || chr(160))) AS e FROM clients_brut),
shared AS (SELECT e FROM e WHERE e IS NOT NULL GROUP BY e HAVING count(*) >= 2)
SELECT id_client, e AS email, nom, prenom, pays, date_inscription
FROM e WHERE e IN (SELECT e FROM shared)
ORDER BY email NULLS FIRST, date_inscription NULLS FIRST
