SELECT owner AS id,
       max(id) FILTER (level = 'district') AS district_id,
       max(name) FILTER (level = 'district') AS district_name,
       max(id) FILTER (level = 'block') AS block_id,
       max(name) FILTER (level = 'block') AS block_name
FROM (${plans/listed_places})
WHERE owner_kind = 'organisation'
GROUP BY owner
