SELECT lower(spentityid) AS name_key, CAST(loginstamp AS DATE) AS login_date,
       max(loginstamp) AS last_seen, count(*) AS logins
FROM login_log
WHERE spentityid IS NOT NULL AND loginstamp IS NOT NULL AND loginstamp < TIMESTAMP '2026-07-01 00:00:00'
GROUP BY 1, 2
