WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, product_id FROM clean_events WHERE action_type <> 'AIME')
)
SELECT
    a.user_id AS user_a,
    b.user_id AS user_b,
    count(*) AS nb_shared,
    nb_shared / (a.size + b.size - nb_shared) AS similarity
FROM baskets AS a
JOIN baskets AS b ON a.product_id = b.product_id AND a.user_id < b.user_id
WHERE a.size >= 3 AND b.size >= 3
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING nb_shared >= 3 AND similarity >= 0.5
