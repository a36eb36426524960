WITH vals AS (
    SELECT eid, revision_id, lower(key) AS key_lower, string_agg(value, ',' ORDER BY value) AS value
    FROM entity_metadata
    WHERE starts_with(lower(key), 'contacts:')
       OR starts_with(lower(key), 'assertionconsumerservice:')
       OR starts_with(lower(key), 'singlesignonservice:')
    GROUP BY 1, 2, 3
),
pair AS (
    SELECT c.id AS eid, c.revision_nr AS current_rev, max(m.revision_id) AS previous_rev
    FROM connections c JOIN (SELECT DISTINCT eid, revision_id FROM entity_metadata) m ON m.eid = c.id
    WHERE m.revision_id < c.revision_nr
    GROUP BY c.id, c.revision_nr
),
cur AS (
    SELECT v.eid, v.key_lower, v.value FROM vals v JOIN pair p ON p.eid = v.eid AND v.revision_id = p.current_rev
),
old AS (
    SELECT v.eid, v.key_lower, v.value FROM vals v JOIN pair p ON p.eid = v.eid AND v.revision_id = p.previous_rev
)
SELECT p.eid AS entity_id, p.previous_rev, p.current_rev,
       coalesce(o.key_lower, c.key_lower) AS key_lower, o.value AS previous_value, c.value AS current_value
FROM old o FULL OUTER JOIN cur c ON o.eid = c.eid AND o.key_lower = c.key_lower
JOIN pair p ON p.eid = coalesce(o.eid, c.eid)
WHERE o.value IS DISTINCT FROM c.value OR o.key_lower IS NULL OR c.key_lower IS NULL
