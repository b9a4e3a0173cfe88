SELECT * FROM client_registry
