WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT product_id, user_id FROM clean_events WHERE action_type <> 'AIME')
),
pairs AS (
    SELECT
        a.product_id,
        b.product_id AS other_product_id,
        count(*) AS nb_shared,
        nb_shared / (a.size + b.size - nb_shared) AS similarity
    FROM audiences AS a
    JOIN audiences AS b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.size, b.size
    HAVING nb_shared >= 2
)
SELECT
    product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id))::INT AS position,
    other_product_id, nb_shared, similarity
FROM pairs
QUALIFY position <= 10
