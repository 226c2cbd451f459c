SELECT slug, count(*) AS schools, count(DISTINCT district_id) AS districts, count(DISTINCT block_id) AS blocks
FROM (${reports/geo_school_report})
GROUP BY slug
