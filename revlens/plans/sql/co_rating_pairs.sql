-- Every pairing of the target's score with another user's on one product.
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
target AS (
    SELECT user_id FROM counted GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
),
pairs AS (
    SELECT v.user_id, v.product_id, t.score AS x, v.score AS y
    FROM counted t JOIN counted v ON t.product_id = v.product_id
    WHERE t.user_id = (SELECT user_id FROM target) AND v.user_id <> t.user_id
)
SELECT user_id, product_id, x AS target_score, y AS score FROM pairs
