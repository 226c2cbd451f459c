SELECT batch_id, course_id, isoyear(last_attempted_on)::INT AS iso_year, week(last_attempted_on)::INT AS iso_week,
       count(*) AS attempts, count(DISTINCT user_id) AS users,
       coalesce(sum(len(question)), 0)::BIGINT AS question_entries,
       coalesce(sum(list_sum([length(q.title) FOR q IN question])), 0)::BIGINT AS title_chars,
       coalesce(sum(total_score), 0) AS score_sum
FROM assessment_aggregator
WHERE last_attempted_on IS NOT NULL
GROUP BY ALL
