WITH attempts AS (
    SELECT *, coalesce(list_sum([q.score FOR q IN question]), 0) AS scored,
           coalesce(list_sum([q.max_score FOR q IN question]), 0) AS possible,
           [TRY_CAST(part AS DOUBLE) FOR part IN string_split(grand_total, '/')] AS printed
    FROM assessment_aggregator
)
SELECT content_id, count(*) AS attempts, count(*) FILTER (total_score IS NULL) AS unscored,
       count(*) FILTER (abs(total_score - scored) > 1e-6) AS score_differs,
       count(*) FILTER (abs(total_max_score - possible) > 1e-6) AS maximum_differs,
       count(*) FILTER (ceil(100 * printed[1] / nullif(printed[2], 0))
                        IS DISTINCT FROM ceil(100 * total_score / nullif(total_max_score, 0))) AS printed_differs
FROM attempts
GROUP BY content_id
