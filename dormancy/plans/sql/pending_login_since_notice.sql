WITH lstate AS (
    SELECT entity_id,
           CASE WHEN bool_or(status = 'removable') THEN 'removable' ELSE 'pending' END AS status,
           CASE WHEN bool_or(status = 'removable') THEN NULL
                ELSE min(deadline) FILTER (WHERE status = 'pending') END AS deadline
    FROM expiry_ledger WHERE status IN ('pending', 'removable')
    GROUP BY entity_id
),
pending AS (
    SELECT entity_id, deadline, CAST(deadline - INTERVAL 14 DAY AS DATE) AS notice_date
    FROM lstate WHERE status = 'pending' AND deadline IS NOT NULL
)
SELECT p.entity_id, p.deadline, p.notice_date, h.last_login, h.last_login IS NOT NULL AS logged_in
FROM pending p
LEFT JOIN (
    SELECT p2.entity_id, max(g.loginstamp) AS last_login
    FROM pending p2
    JOIN connections c ON c.id = p2.entity_id
    JOIN login_log g ON lower(g.spentityid) = lower(c.name)
    WHERE g.loginstamp >= CAST(p2.notice_date AS TIMESTAMP) AND g.loginstamp < TIMESTAMP '2026-07-01 00:00:00'
    GROUP BY p2.entity_id
) h ON h.entity_id = p.entity_id
