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
)
SELECT entity_id, slot, contact_type, email, given_name, surname, last_updated FROM slot_pivot
