WITH contents AS (
    SELECT courseid, batchid, userid, content_id, max(total_score) AS best, count(*) AS tries
    FROM assessment_aggregator JOIN user_enrolments ON userid = user_id AND courseid = course_id AND batchid = batch_id
    WHERE active AND total_score IS NOT NULL GROUP BY ALL
), learners AS (
    SELECT courseid, batchid, userid, sum(best) AS score, count(*) AS contents, sum(tries)::BIGINT AS attempts
    FROM contents GROUP BY ALL
)
SELECT courseid, batchid,
       row_number() OVER (PARTITION BY courseid, batchid ORDER BY score DESC, attempts, userid)::INT AS place,
       userid, score, contents, attempts
FROM learners
QUALIFY place <= 10
