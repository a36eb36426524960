WITH cur AS (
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
)
SELECT * FROM cur
), contact AS (
WITH cmeta AS (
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
)
SELECT * FROM first_contact
), used AS (
  SELECT lower(idpentityid) AS k, max(loginstamp) AS last_seen, count(*) AS logins
  FROM login_log WHERE loginstamp < TIMESTAMP '2026-07-01' GROUP BY 1
)
SELECT cur.entity_id, cur.name, cur.created_at, used.last_seen, coalesce(used.logins, 0) AS logins,
  CASE WHEN used.last_seen < TIMESTAMP '2026-01-02' THEN 'idle'
    WHEN used.last_seen IS NULL AND cur.created_at < TIMESTAMP '2026-05-02' THEN 'never_used' END AS reason,
  contact.email
FROM cur LEFT JOIN used ON used.k = lower(cur.name) LEFT JOIN contact ON contact.entity_id = cur.entity_id
WHERE lower(cur.type) = 'saml20-idp' AND lower(cur.state) = 'testaccepted'
