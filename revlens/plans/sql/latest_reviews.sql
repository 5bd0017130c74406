-- The newest opinion of every user on every product.
WITH counted AS (
    SELECT user_id, product_id, score, review_time, loaded_at,
           CAST(CASE WHEN total_votes = 0 THEN 0
                     ELSE least((CAST(helpful_votes AS BIGINT) * 100) // total_votes, 100)
                END AS INTEGER) AS helpfulness,
           year(make_timestamp(review_time * 1000000)) AS y,
           month(make_timestamp(review_time * 1000000)) AS m
    FROM reviews
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
      AND review_time IS NOT NULL AND helpful_votes IS NOT NULL AND total_votes IS NOT NULL
)
SELECT user_id, product_id, score, review_time, helpfulness, n_rows
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, product_id) AS n_rows,
             row_number() OVER (PARTITION BY user_id, product_id
                                ORDER BY review_time DESC, loaded_at DESC, score DESC, helpfulness DESC) AS place
      FROM counted)
WHERE place = 1
