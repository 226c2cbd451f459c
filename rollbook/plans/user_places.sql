SELECT userid,
       max(name) FILTER (level = 'state') AS state,
       max(name) FILTER (level = 'district') AS district,
       max(name) FILTER (level = 'block') AS block,
       max(name) FILTER (level = 'cluster') AS cluster
FROM user_account LEFT JOIN (${plans/listed_places}) ON owner_kind = 'user' AND owner = userid
GROUP BY userid
