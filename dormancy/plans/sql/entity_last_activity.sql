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
)
SELECT * FROM act
