WITH cur AS ({current_revisions}),
last AS ({last_login_per_name}),
exempt AS ({exempt_entities}),
reachable AS (SELECT DISTINCT entity_id FROM ({valid_contact_slots})),
entities AS (
    SELECT lower(r.state) AS state, r.created_at, l.last_seen,
           r.entity_id IN (SELECT entity_id FROM exempt) AS exempt,
           r.entity_id IN (SELECT entity_id FROM reachable) AS reachable
    FROM cur r LEFT JOIN last l ON l.name_key = lower(r.name)
    WHERE lower(r.type) = 'saml20-sp'
),
settings AS (
    SELECT state, idle_days, grace_days
    FROM (VALUES ('testaccepted'), ('prodaccepted')) s(state), (VALUES (90), (180), (365)) i(idle_days),
         (VALUES (30), (60), (90)) g(grace_days)
),
judged AS (
    SELECT s.*, e.exempt, e.reachable,
           coalesce(e.last_seen < TIMESTAMP '2026-07-01 00:00:00' - to_days(s.idle_days), false) AS idle,
           coalesce(e.last_seen IS NULL AND e.created_at < TIMESTAMP '2026-07-01 00:00:00' - to_days(s.grace_days), false) AS unused
    FROM settings s LEFT JOIN entities e ON e.state = s.state
)
SELECT state, idle_days, grace_days, count(*) FILTER (WHERE idle) AS idle, count(*) FILTER (WHERE unused) AS never_used,
       count(*) FILTER (WHERE (idle OR unused) AND NOT exempt) AS candidates,
       count(*) FILTER (WHERE (idle OR unused) AND NOT exempt AND reachable) AS contacts
FROM judged GROUP BY 1, 2, 3
