-- Each review's helpfulness lifted towards its peers.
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
u AS (
    SELECT user_id, avg(helpfulness) AS u FROM counted GROUP BY user_id
),
a AS (
    SELECT product_id, score, avg(helpfulness) AS a FROM counted GROUP BY product_id, score
),
adj AS (
    SELECT c.user_id, c.product_id, c.score, c.helpfulness, u.u AS user_mean, a.a AS peer_mean,
           CASE WHEN a.a <= u.u THEN u.u ELSE (u.u + a.a) / 2 END AS adjusted
    FROM counted c JOIN u ON u.user_id = c.user_id
    JOIN a ON a.product_id = c.product_id AND a.score = c.score
),
uh AS (
    SELECT user_id, avg(adjusted) AS user_helpfulness FROM adj GROUP BY user_id
)
SELECT user_id, product_id, score, helpfulness, user_mean, peer_mean, adjusted FROM adj
