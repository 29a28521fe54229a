SELECT * FROM int_correspondance_clients
