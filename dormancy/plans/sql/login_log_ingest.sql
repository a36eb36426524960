SELECT loginstamp, userid, spentityid, idpentityid, spentityname, idpentityname,
       CAST(loginstamp AS DATE) AS login_date
FROM login_log
WHERE loginstamp IS NOT NULL AND spentityid IS NOT NULL
