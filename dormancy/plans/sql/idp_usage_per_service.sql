WITH per_pair AS (
    SELECT lower(spentityid) AS name_key, lower(idpentityid) AS idp_key, count(*) AS logins,
           count(DISTINCT userid) AS users, max(loginstamp) AS last_seen
    FROM login_log
    WHERE spentityid IS NOT NULL
      AND loginstamp >= TIMESTAMP '2026-01-02 00:00:00' AND loginstamp < TIMESTAMP '2026-07-01 00:00:00'
    GROUP BY 1, 2
)
SELECT p.name_key, p.idp_key, p.logins, p.users, p.last_seen, n.providers
FROM per_pair p JOIN (SELECT name_key, count(*) AS providers FROM per_pair GROUP BY name_key) n
  ON n.name_key = p.name_key
