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
),
cmeta AS (
    SELECT m.id, m.eid, m.revision_id, m.key, m.value, m.created
    FROM entity_metadata m JOIN connections c ON m.eid = c.id AND m.revision_id = c.revision_nr
),
crow AS (
    SELECT eid AS entity_id, CAST(split_part(key, ':', 2) AS INTEGER) AS slot,
           lower(split_part(key, ':', 3)) AS field, value, created
    FROM cmeta WHERE lower(key) IN ('contacts:0:emailaddress', 'contacts:0:contacttype', 'contacts:0:givenname', 'contacts:0:surname', 'contacts:1:emailaddress', 'contacts:1:contacttype', 'contacts:1:givenname', 'contacts:1:surname', 'contacts:2:emailaddress', 'contacts:2:contacttype', 'contacts:2:givenname', 'contacts:2:surname')
),
slot_pivot AS (
    SELECT entity_id, slot,
           string_agg(value, ',' ORDER BY value) FILTER (WHERE field = 'contacttype') AS contact_type,
           string_agg(value, ',' ORDER BY value) FILTER (WHERE field = 'emailaddress') AS email,
           string_agg(value, ',' ORDER BY value) FILTER (WHERE field = 'givenname') AS given_name,
           string_agg(value, ',' ORDER BY value) FILTER (WHERE field = 'surname') AS surname,
           max(created) AS last_updated
    FROM crow GROUP BY entity_id, slot
),
valid AS (
    SELECT * FROM slot_pivot
    WHERE lower(contact_type) = 'technical' AND email IS NOT NULL AND email <> ''
),
first_contact AS (
    SELECT entity_id, slot, contact_type, email, given_name, surname, last_updated FROM (
        SELECT v.*, row_number() OVER (PARTITION BY entity_id ORDER BY slot) AS rn FROM valid v
    ) WHERE rn = 1
),
display AS (
    SELECT eid AS entity_id, string_agg(value, ',' ORDER BY value) AS display_name
    FROM cmeta WHERE lower(key) = 'name:en' GROUP BY eid
),
tc AS (
    SELECT k.entity_id, cur.current_rev AS rev, cur.state, cur.type, cur.entity_name, f.last_updated,
           d.display_name, f.email, f.contact_type, f.given_name, f.surname, f.slot
    FROM candidates k
    JOIN first_contact f ON f.entity_id = k.entity_id
    JOIN cur ON cur.entity_id = k.entity_id
    LEFT JOIN display d ON d.entity_id = k.entity_id
),
lstate AS (
    SELECT entity_id,
           CASE WHEN bool_or(status = 'removable') THEN 'removable' ELSE 'pending' END AS status,
           CASE WHEN bool_or(status = 'removable') THEN NULL
                ELSE min(deadline) FILTER (WHERE status = 'pending') END AS deadline
    FROM expiry_ledger WHERE status IN ('pending', 'removable')
    GROUP BY entity_id
),
adv AS (
    SELECT coalesce(p.entity_id, l.entity_id) AS entity_id, p.status AS prior_status,
           p.deadline AS prior_deadline, l.entity_id IS NOT NULL AS listed,
           CASE WHEN p.status = 'removable' THEN 'stay'
                WHEN p.status IS NULL THEN 'open'
                WHEN l.entity_id IS NOT NULL AND p.deadline <= DATE '2026-07-01' THEN 'promote'
                WHEN l.entity_id IS NOT NULL THEN 'carry'
                ELSE 'release' END AS action
    FROM lstate p FULL OUTER JOIN (SELECT DISTINCT entity_id FROM tc) l ON p.entity_id = l.entity_id
),
labelled AS (
    SELECT entity_id, prior_status, prior_deadline, listed, action,
           CASE WHEN action IN ('stay', 'promote') THEN 'removable'
                WHEN action IN ('open', 'carry') THEN 'pending' END AS status,
           CASE WHEN action = 'open' THEN DATE '2026-07-15'
                WHEN action = 'carry' THEN prior_deadline END AS deadline
    FROM adv
)
SELECT * FROM labelled
