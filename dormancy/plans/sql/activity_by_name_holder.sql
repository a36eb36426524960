WITH starts AS (
    SELECT eid, valid_from, arg_max(name, id) AS name FROM connection_history GROUP BY eid, valid_from
),
held AS (
    SELECT eid, lower(name) AS name_key, valid_from,
           lead(valid_from) OVER (PARTITION BY eid ORDER BY valid_from) AS valid_until,
           lower(last_value(name) OVER (
               PARTITION BY eid ORDER BY valid_from ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
           )) AS latest_key
    FROM starts
),
credited AS (
    SELECT h.eid, l.loginstamp, h.name_key <> h.latest_key AS earlier
    FROM login_log l JOIN held h
      ON h.name_key = lower(l.spentityid) AND l.loginstamp >= h.valid_from
     AND (h.valid_until IS NULL OR l.loginstamp < h.valid_until)
    WHERE l.loginstamp < TIMESTAMP '2026-07-01 00:00:00'
)
SELECT e.eid AS entity_id, max(c.loginstamp) AS last_seen, count(c.loginstamp) AS logins,
       count(*) FILTER (WHERE c.earlier) AS earlier_name_logins
FROM (SELECT DISTINCT eid FROM connection_history) e LEFT JOIN credited c ON c.eid = e.eid
GROUP BY e.eid
