SELECT lower(spentityid) AS name_key, min(loginstamp) AS first_at, max(loginstamp) AS last_at,
       count(*) AS logins
FROM login_log
WHERE spentityid IS NOT NULL AND loginstamp >= TIMESTAMP '2026-07-01 00:00:00'
GROUP BY 1
