WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT product_id, user_id FROM clean_events)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences AS a
JOIN audiences AS b ON a.user_id = b.user_id AND a.product_id < b.product_id
WHERE a.size >= 5 AND b.size >= 5
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING similarity >= 0.4
