-- Co-review rows per other user.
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
)
SELECT v.user_id, count(*) AS n_co_reviews FROM counted v
WHERE v.user_id <> (SELECT user_id FROM target)
  AND v.product_id IN (SELECT product_id FROM counted WHERE user_id = (SELECT user_id FROM target))
GROUP BY v.user_id HAVING count(*) >= 1
