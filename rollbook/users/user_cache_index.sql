WITH memberships AS (
    SELECT userid, m.organisationid AS id
    FROM (SELECT userid, unnest(memberships) AS m FROM user_account)
    WHERE NOT m.isdeleted AND m.organisationid IS NOT NULL
), schools AS (
    SELECT userid, min(id) AS id FROM memberships JOIN organisation USING (id) WHERE organisationtype = '2' GROUP BY ALL
)
SELECT userid, firstname, lastname, email,
       if(u.rootorgid = '0100000000000000001', 'Self-Signed-In', 'Validated') AS usersignintype,
       state, district, block, cluster, usertype, usersubtype, framework['board'][1] AS board,
       CASE WHEN u.rootorgid IS NOT NULL AND userid IN (SELECT userid FROM memberships)
            THEN coalesce(root.orgname, '') END AS orgname,
       replace(replace(school.orgname, '[', '\['), ']', '\]') AS schoolname, school.externalid AS schoolcode
FROM user_account u
JOIN (${plans/user_places}) USING (userid)
JOIN (${plans/user_types}) USING (userid)
LEFT JOIN schools USING (userid)
LEFT JOIN organisation school ON school.id = schools.id
LEFT JOIN organisation root ON root.id = u.rootorgid
