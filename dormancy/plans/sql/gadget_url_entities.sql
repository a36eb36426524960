WITH gadget AS (
    SELECT DISTINCT eid FROM entity_metadata
    WHERE lower(key) = lower('coin:gadgetbaseurl') AND value IS NOT NULL
)
SELECT * FROM gadget
