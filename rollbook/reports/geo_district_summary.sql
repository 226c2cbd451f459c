SELECT slug, row_number() OVER (PARTITION BY slug ORDER BY district_name NULLS FIRST)::INT AS row_index, district_name,
       count(DISTINCT block_id) AS blocks, count(DISTINCT externalid) AS schools
FROM (${reports/geo_school_report})
GROUP BY slug, district_name
