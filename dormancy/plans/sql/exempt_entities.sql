WITH gadget AS (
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
)
SELECT * FROM exempt
