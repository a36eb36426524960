SELECT id AS entity_id, name, created AS created_at
FROM connections WHERE created < TIMESTAMP '2026-05-02 00:00:00'
