SELECT lower(name) AS name_key, count(*) AS entities, count(DISTINCT name) AS spellings, min(id) AS first_id
FROM connections
GROUP BY lower(name)
HAVING count(*) > 1
