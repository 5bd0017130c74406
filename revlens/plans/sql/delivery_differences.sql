-- Records added, removed and unchanged since the previous delivery of a file, repeats counted.
WITH records AS (SELECT DISTINCT src_file, src_offset, received_at, body FROM review_blocks),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY src_file ORDER BY received_at) AS delivery FROM records),
counts AS (SELECT src_file, delivery, body, count(*) AS n FROM numbered GROUP BY ALL),
deliveries AS (SELECT DISTINCT src_file, delivery, received_at FROM numbered),
compared AS (
    SELECT coalesce(now.src_file, before.src_file) AS src_file, coalesce(now.delivery, before.delivery + 1) AS delivery,
           coalesce(now.n, 0) AS a, coalesce(before.n, 0) AS b
    FROM counts now
    FULL JOIN counts before
      ON before.src_file = now.src_file AND before.delivery + 1 = now.delivery AND before.body = now.body
)
SELECT src_file, received_at, sum(greatest(a - b, 0)) AS n_added, sum(greatest(b - a, 0)) AS n_removed,
       sum(least(a, b)) AS n_unchanged
FROM compared JOIN deliveries USING (src_file, delivery)
GROUP BY src_file, received_at
