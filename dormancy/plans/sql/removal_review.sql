WITH marked AS (
    SELECT entity_id FROM ({next_ledger}) WHERE status = 'removable'
),
login_log AS (
    SELECT * FROM login_log UNION ALL SELECT * FROM gateway_logins
),
seen AS ({last_login_per_name}),
scope AS ({entity_scope}),
flagged AS ({flagged_entities}),
exempt AS ({exempt_entities})
SELECT m.entity_id, c.name, s.last_seen,
       CASE WHEN c.id IS NULL THEN 'not_registered'
            WHEN m.entity_id NOT IN (SELECT entity_id FROM scope) THEN 'out_of_scope'
            WHEN m.entity_id NOT IN (SELECT entity_id FROM flagged) THEN 'not_flagged'
            WHEN m.entity_id IN (SELECT entity_id FROM exempt) THEN 'exempt' END AS objection
FROM marked m LEFT JOIN connections c ON c.id = m.entity_id LEFT JOIN seen s ON s.name_key = lower(c.name)
