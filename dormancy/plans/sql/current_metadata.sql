WITH cmeta AS (
    SELECT m.id, m.eid, m.revision_id, m.key, m.value, m.created
    FROM entity_metadata m JOIN connections c ON m.eid = c.id AND m.revision_id = c.revision_nr
)
SELECT * FROM cmeta
