SELECT id AS school_id, slug,
       row_number() OVER (PARTITION BY slug ORDER BY district_name NULLS FIRST, id) AS row_index,
       orgname AS school_name, channel, externalid, district_id, district_name, block_id, block_name
FROM organisation JOIN (${plans/organisation_places}) USING (id)
WHERE status = 1 AND slug IS NOT NULL AND district_id IS NOT NULL
