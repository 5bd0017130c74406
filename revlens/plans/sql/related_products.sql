-- The 20 products that most reviewers of each product also reviewed.
WITH reviewed AS (
    SELECT DISTINCT user_id, product_id
    FROM reviews
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
      AND review_time IS NOT NULL AND helpful_votes IS NOT NULL AND total_votes IS NOT NULL
),
sizes AS (SELECT product_id, count(*) AS n_reviewers FROM reviewed GROUP BY product_id),
common AS (
    SELECT a.product_id, b.product_id AS related_id, count(*) AS n_common
    FROM reviewed a JOIN reviewed b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT c.product_id,
       row_number() OVER (
           PARTITION BY c.product_id ORDER BY n_common DESC, n_reviewers, related_id
       ) AS position,
       related_id, n_common, n_reviewers
FROM common c JOIN sizes s ON s.product_id = c.related_id
QUALIFY position <= 20
