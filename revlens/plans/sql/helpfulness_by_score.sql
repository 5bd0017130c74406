-- Mean percent helpfulness per star score.
WITH voted AS (
    SELECT score, total_votes > 0 AS voted,
           CASE WHEN total_votes = 0 THEN 0
                ELSE least((CAST(helpful_votes AS BIGINT) * 100) // total_votes, 100) END AS helpfulness
    FROM reviews
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
      AND review_time IS NOT NULL AND helpful_votes IS NOT NULL AND total_votes IS NOT NULL
)
SELECT score, count(*) AS n_reviews, count(*) FILTER (WHERE voted) AS n_voted,
       avg(helpfulness) AS mean_helpfulness,
       avg(helpfulness) FILTER (WHERE voted) AS mean_helpfulness_voted
FROM voted GROUP BY score
