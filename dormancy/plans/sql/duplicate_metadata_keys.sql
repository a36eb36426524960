SELECT eid, revision_id, lower(key) AS key_lower, count(*) AS rows,
       count(DISTINCT value) AS values_distinct, bool_or(value IS NULL) AS has_null
FROM entity_metadata
GROUP BY eid, revision_id, lower(key)
HAVING count(*) > 1
