-- What was loaded of a user's reviews when each recommendation was requested.
SELECT r.request_id, r.user_id, r.requested_at, count(v.loaded_at) AS n_reviews,
       avg(v.score) AS mean_score, max(v.loaded_at) AS last_loaded_at
FROM rec_requests r
LEFT JOIN (
    SELECT user_id, score, loaded_at
    FROM reviews
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
      AND review_time IS NOT NULL AND helpful_votes IS NOT NULL AND total_votes IS NOT NULL
) v ON v.user_id = r.user_id AND v.loaded_at <= r.requested_at
GROUP BY r.request_id, r.user_id, r.requested_at
