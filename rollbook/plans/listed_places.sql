-- The place at each level of every user's and every organisation's place list.
WITH lists AS (
    SELECT 'user' AS owner_kind, userid AS owner, profilelocation AS text FROM user_account
    UNION ALL
    SELECT 'organisation', id, orglocation FROM organisation
), entries AS (
    SELECT owner_kind, owner, lower(entry ->> 'type') AS level, entry ->> 'id' AS id, place
    FROM lists, unnest(json_extract(TRY_CAST(text AS JSON), '$[*]')) WITH ORDINALITY AS listed(entry, place)
    QUALIFY row_number() OVER (PARTITION BY owner_kind, owner, level ORDER BY place) = 1
)
SELECT owner_kind, owner, level, g.id, g.name
FROM entries e JOIN geo_location g ON g.id = e.id AND g.type = e.level
