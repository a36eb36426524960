WITH picked AS (
    SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY eid, revision_id ORDER BY id) AS rn
        FROM connection_revisions r
    ) WHERE rn = 1
),
cur AS (
    SELECT c.id AS entity_id, c.revision_nr AS current_rev, c.name, c.created AS created_at,
           p.entityid AS entity_name, p.type, p.state, p.created AS revision_created
    FROM connections c JOIN picked p ON p.eid = c.id AND p.revision_id = c.revision_nr
),
scope AS (
    SELECT entity_id, current_rev, name, created_at FROM cur
    WHERE lower(type) = 'saml20-sp' AND lower(state) = 'testaccepted'
),
aged AS (
    SELECT entity_id, current_rev, name, created_at FROM scope WHERE created_at < TIMESTAMP '2026-05-02 00:00:00'
)
SELECT * FROM aged
