WITH RECURSIVE walks AS (
    SELECT id, [id] AS chain, parentid AS next FROM geo_location
    UNION ALL
    SELECT w.id, list_append(chain, g.id), g.parentid
    FROM walks w JOIN geo_location g ON g.id = w.next
    WHERE NOT list_contains(chain, g.id)
), chains AS (
    FROM walks QUALIFY row_number() OVER (PARTITION BY id ORDER BY len(chain) DESC) = 1
), residents AS (
    SELECT userid, unnest(chain) AS id
    FROM (SELECT userid, unnest(TRY_CAST(profilelocation AS JSON) ->> '$[*].id') AS id FROM user_account)
    JOIN chains USING (id)
)
SELECT id, CASE WHEN next IS NULL THEN 'rooted' WHEN list_contains(chain, next)
       THEN 'loop' ELSE 'orphan' END AS outcome,
       len(chain)::INT AS chain_length, CASE WHEN outcome <> 'loop' THEN chain[-1] END AS top_id,
       coalesce(users, 0) AS users
FROM chains LEFT JOIN (SELECT id, count(DISTINCT userid) AS users FROM residents GROUP BY id) USING (id)
