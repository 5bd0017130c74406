-- The stored reviews: one row per complete review, with its UTC year.
SELECT user_id, product_id, score, review_time,
       CAST(CASE WHEN total_votes = 0 THEN 0
                 ELSE least((CAST(helpful_votes AS BIGINT) * 100) // total_votes, 100)
            END AS INTEGER) AS helpfulness,
       CAST(year(make_timestamp(review_time * 1000000)) AS INTEGER) AS year
FROM reviews
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
  AND review_time IS NOT NULL AND helpful_votes IS NOT NULL AND total_votes IS NOT NULL
