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
last AS (
    SELECT lower(spentityid) AS name_key, max(loginstamp) AS last_seen, count(*) AS logins
    FROM login_log
    WHERE spentityid IS NOT NULL AND loginstamp IS NOT NULL AND loginstamp < TIMESTAMP '2026-07-01 00:00:00'
    GROUP BY 1
),
act AS (
    SELECT s.entity_id, s.current_rev, s.name, s.created_at, l.last_seen, coalesce(l.logins, 0) AS logins
    FROM scope s LEFT JOIN last l ON l.name_key = lower(s.name)
),
idle AS (
    SELECT entity_id, current_rev, name, last_seen FROM act WHERE last_seen < TIMESTAMP '2026-01-02 00:00:00'
),
seen AS (
    SELECT entity_id, current_rev, name, last_seen FROM act WHERE last_seen < TIMESTAMP '2026-07-01 00:00:00'
),
aged AS (
    SELECT entity_id, current_rev, name, created_at FROM scope WHERE created_at < TIMESTAMP '2026-05-02 00:00:00'
),
never_used AS (
    SELECT * FROM aged WHERE entity_id NOT IN (SELECT entity_id FROM seen)
),
flagged AS (
    SELECT a.entity_id, a.current_rev, a.name, a.last_seen, a.created_at, 'idle' AS reason
    FROM act a WHERE a.entity_id IN (SELECT entity_id FROM idle)
    UNION ALL
    SELECT n.entity_id, n.current_rev, n.name, CAST(NULL AS TIMESTAMP) AS last_seen, n.created_at, 'never_used' AS reason
    FROM never_used n
),
gadget AS (
    SELECT DISTINCT eid FROM entity_metadata
    WHERE lower(key) = lower('coin:gadgetbaseurl') AND value IS NOT NULL
),
exempt AS (
    SELECT c.id AS entity_id, c.revision_nr AS current_rev FROM connections c
    WHERE c.id IN (SELECT eid FROM gadget)
      AND EXISTS (
        SELECT 1 FROM entity_metadata m
        WHERE m.eid = c.id AND m.revision_id = c.revision_nr
          AND lower(m.key) = lower('AssertionConsumerService:0:Location') AND m.value = ''
      )
),
candidates AS (
    SELECT * FROM flagged WHERE entity_id NOT IN (SELECT entity_id FROM exempt)
)
SELECT entity_id FROM candidates
