-- Bayesian mean score of every product with a prior weight of 150.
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
stats AS (
    SELECT product_id, count(*) AS n_reviews, sum(score) AS score_sum FROM counted GROUP BY product_id
),
bayes AS (
    SELECT product_id, n_reviews, score_sum / n_reviews AS mean_score,
           (score_sum + 150 * (SELECT sum(score) / count(*) FROM counted)) / (n_reviews + 150) AS bayes_score
    FROM stats
)
SELECT product_id, n_reviews, mean_score, bayes_score FROM bayes
