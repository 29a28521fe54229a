SELECT * FROM stg_clients
