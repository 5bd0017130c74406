-- The 20 best products of each year, each year with its own prior.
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
yp AS (
    SELECT y, product_id, count(*) AS n, sum(score) AS s FROM counted GROUP BY y, product_id
),
py AS (
    SELECT y, sum(s) / sum(n) AS c FROM yp GROUP BY y
),
sc AS (
    SELECT yp.y AS year, product_id, (s + 150 * c) / (n + 150) AS bayes_score FROM yp JOIN py ON yp.y = py.y
)
SELECT year, position, product_id, bayes_score FROM (
    SELECT year, product_id, bayes_score,
           row_number() OVER (PARTITION BY year ORDER BY round(bayes_score, 6) DESC, product_id) AS position
    FROM sc
) WHERE position <= 20
