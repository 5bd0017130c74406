-- Rings of reviewers who agree on at least two products and half of either's products.
WITH RECURSIVE counted AS (
    SELECT DISTINCT user_id, product_id, score, review_time
    FROM reviews
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
      AND review_time IS NOT NULL AND helpful_votes IS NOT NULL AND total_votes IS NOT NULL
),
sizes AS (SELECT user_id, count(DISTINCT product_id) AS n FROM counted GROUP BY user_id),
agreed AS (
    SELECT a.user_id AS a, b.user_id AS b, count(DISTINCT a.product_id) AS n
    FROM counted a JOIN counted b USING (product_id, score)
    WHERE a.user_id <> b.user_id AND abs(a.review_time - b.review_time) <= 2592000
    GROUP BY 1, 2
),
links AS (
    SELECT a, b
    FROM agreed JOIN sizes sa ON sa.user_id = a JOIN sizes sb ON sb.user_id = b
    WHERE agreed.n >= 2 AND 2 * agreed.n >= sa.n AND 2 * agreed.n >= sb.n
),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS user_id, min(least(a, b)) AS ring_id, count(DISTINCT b) AS ring_size,
       (SELECT count(*) FROM links WHERE links.a = reach.a) AS n_links
FROM reach
GROUP BY a
