-- Review figures by product, year and score with all subtotals.
SELECT product_id, year, score, count(*) AS n_reviews, count(DISTINCT user_id) AS n_reviewers, avg(stars) AS mean_score
FROM (
    SELECT product_id, user_id, score, score AS stars, CAST(year(make_timestamp(review_time * 1000000)) AS INTEGER) AS year
    FROM reviews
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
      AND review_time IS NOT NULL AND helpful_votes IS NOT NULL AND total_votes IS NOT NULL
)
GROUP BY CUBE (product_id, year, score)
