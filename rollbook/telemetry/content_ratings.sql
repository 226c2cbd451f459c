SELECT object_id AS content_id, count(*) AS ratings, sum(rating) AS rating_sum, sum(rating) / count(*) AS average_rating
FROM (${plans/ratings})
GROUP BY ALL
