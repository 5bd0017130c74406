-- Answers to every queued trend request.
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
req AS (
    SELECT DISTINCT * FROM (
        SELECT request_id, granularity, year_from, year_to, unnest(product_ids) AS product_id
        FROM trend_requests
    )
),
known AS (SELECT DISTINCT product_id FROM counted),
bad AS (
    SELECT DISTINCT r.request_id FROM req r LEFT JOIN known k ON k.product_id = r.product_id
    WHERE k.product_id IS NULL
),
ok AS (SELECT * FROM req WHERE request_id NOT IN (SELECT request_id FROM bad))
SELECT o.request_id, o.product_id, c.y AS period, avg(c.score) AS avg_score
FROM ok o JOIN counted c ON c.product_id = o.product_id
WHERE o.granularity = 'year'
  AND (o.year_from IS NULL OR c.y >= o.year_from) AND (o.year_to IS NULL OR c.y <= o.year_to)
GROUP BY o.request_id, o.product_id, c.y
UNION ALL
SELECT o.request_id, o.product_id, c.m AS period, avg(c.score) AS avg_score
FROM ok o JOIN counted c ON c.product_id = o.product_id
WHERE o.granularity = 'month' AND c.y = o.year_from
GROUP BY o.request_id, o.product_id, c.m
