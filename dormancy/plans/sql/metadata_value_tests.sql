SELECT id, value IS NOT NULL AS has_value,
       coalesce(value = '', false) AS is_blank,
       coalesce(value <> '', false) AS is_filled
FROM entity_metadata
