-- Predicted score of every unseen product a neighbour reviewed.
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
),
sims AS (
    SELECT user_id, sum(x * y) / sqrt(sum(x * x) * sum(y * y)) AS similarity, count(*) AS n_pairs
    FROM pairs GROUP BY user_id HAVING sum(x * x) * sum(y * y) > 0
),
neighbors AS (
    SELECT user_id, similarity FROM sims ORDER BY similarity DESC, user_id DESC LIMIT 1000
),
means AS (
    SELECT user_id, avg(score) AS mean_score FROM counted GROUP BY user_id
),
seen AS (
    SELECT DISTINCT product_id FROM counted WHERE user_id = (SELECT user_id FROM target)
),
pred AS (
    SELECT c.product_id,
           (SELECT mean_score FROM means WHERE user_id = (SELECT user_id FROM target))
           + sum(n.similarity * (c.score - mm.mean_score)) / (SELECT sum(similarity) FROM neighbors)
           AS prediction
    FROM counted c
    JOIN neighbors n ON c.user_id = n.user_id
    JOIN means mm ON mm.user_id = c.user_id
    WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.product_id = c.product_id)
    GROUP BY c.product_id
)
SELECT product_id, prediction FROM pred
