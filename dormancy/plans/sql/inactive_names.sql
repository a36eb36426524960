WITH last AS (
    SELECT lower(spentityid) AS name_key, max(loginstamp) AS last_seen, count(*) AS logins
    FROM login_log
    WHERE spentityid IS NOT NULL AND loginstamp IS NOT NULL AND loginstamp < TIMESTAMP '2026-07-01 00:00:00'
    GROUP BY 1
)
SELECT * FROM last WHERE last_seen < TIMESTAMP '2026-01-02 00:00:00'
