-- Score minus the author's mean score.
WITH counted AS (
    SELECT user_id, product_id, score, review_time,
           CAST(CASE WHEN total_votes = 0 THEN 0
                     ELSE least((CAST(helpful_votes AS BIGINT) * 100) // total_votes, 100)
                END AS INTEGER) AS helpfulness,
           year(make_timestamp(review_time * 1000000)) AS y,
           month(make_timestamp(review_time * 1000000)) AS m
    FROM reviews
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
      AND review_time IS NOT NULL AND helpful_votes IS NOT NULL AND total_votes IS NOT NULL
),
means AS (
    SELECT user_id, avg(score) AS mean_score FROM counted GROUP BY user_id
)
SELECT c.user_id, c.product_id, c.score, c.score - m.mean_score AS deviation
FROM counted c JOIN means m ON m.user_id = c.user_id
