WITH memberships AS (
    SELECT DISTINCT userid, rootorgid, m.organisationid
    FROM (SELECT userid, rootorgid, unnest(memberships) AS m FROM user_account)
    WHERE NOT m.isdeleted AND m.organisationid IS NOT NULL AND rootorgid IS NOT NULL
)
SELECT userid, organisationid, if(organisationid = m.rootorgid, 'root_only', 'sub') AS relation,
       own.orgname, root.orgname AS root_orgname
FROM memberships m
LEFT JOIN organisation own ON own.id = organisationid
LEFT JOIN organisation root ON root.id = m.rootorgid
QUALIFY relation = 'sub' OR count(*) OVER (PARTITION BY userid) = 1
