WITH members AS (
    SELECT DISTINCT userid, m.organisationid AS id
    FROM (SELECT userid, unnest(memberships) AS m FROM user_account) WHERE NOT m.isdeleted
), schools AS (
    SELECT id AS school_id, coalesce(district_id, '') AS district_id, count(DISTINCT m.userid) AS members,
           count(DISTINCT e.userid) AS enrolled_members, count(e.userid) AS enrolments,
           count(completedon) AS completions
    FROM organisation o
    LEFT JOIN (${plans/organisation_places}) USING (id)
    LEFT JOIN members m USING (id)
    LEFT JOIN user_enrolments e ON e.userid = m.userid AND e.active
    WHERE organisationtype = '2' AND o.status = 1
    GROUP BY ALL
)
SELECT *, completions / nullif(enrolments, 0) AS completion_rate,
       rank() OVER (PARTITION BY district_id ORDER BY completions DESC) AS district_rank
FROM schools
