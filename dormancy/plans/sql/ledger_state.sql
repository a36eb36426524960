WITH lstate AS (
    SELECT entity_id,
           CASE WHEN bool_or(status = 'removable') THEN 'removable' ELSE 'pending' END AS status,
           CASE WHEN bool_or(status = 'removable') THEN NULL
                ELSE min(deadline) FILTER (WHERE status = 'pending') END AS deadline
    FROM expiry_ledger WHERE status IN ('pending', 'removable')
    GROUP BY entity_id
)
SELECT * FROM lstate
