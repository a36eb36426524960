WITH attributes AS (
    SELECT eid, revision_id, split_part(lower(key), ':', 2) AS slot, split_part(lower(key), ':', 3) AS field,
           lower(trim(value, ' ')) AS value
    FROM entity_metadata
    WHERE eid IN (SELECT entity_id FROM ({contactless_candidates}))
      AND regexp_full_match(lower(key), 'contacts:[0-9]+:(emailaddress|contacttype)')
),
addresses AS (
    SELECT e.eid AS entity_id, e.value AS email, max(e.revision_id) AS last_revision,
           bool_or(EXISTS (
               SELECT 1 FROM attributes t
               WHERE t.eid = e.eid AND t.revision_id = e.revision_id AND t.slot = e.slot
                 AND t.field = 'contacttype' AND t.value = 'technical'
           )) AS technical
    FROM attributes e WHERE e.field = 'emailaddress' AND e.value <> ''
    GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (
    PARTITION BY entity_id ORDER BY technical DESC, last_revision DESC, email
) AS INTEGER) AS position
FROM addresses
