WITH clicks AS (
    SELECT *, CASE WHEN json_type(body, 'k') IN ('BIGINT', 'UBIGINT') THEN (body ->> 'k')::BIGINT END AS k
    FROM (SELECT *, CASE WHEN json_valid(props) THEN props::JSON END AS body FROM events)
),
suppliers AS (SELECT l_partkey, min(l_suppkey) AS supplier FROM lineitem GROUP BY l_partkey)
SELECT
    strftime(ts, '%Y-%m-%dT%H:%M:%SZ') AS timestamp,
    printf('usr_%04d', clicks.user_id) AS user_id,
    n_name AS user_city,
    printf('prod_%05d', k) AS product_id,
    p_type AS product_cat,
    printf('sel_%04d', supplier) AS seller_id,
    CASE event_type
        WHEN 'view' THEN 'AIME' WHEN 'click' THEN 'VOUT' WHEN 'purchase' THEN 'ACHAT'
        ELSE upper(event_type)
    END AS action_type,
    value AS price
FROM clicks
LEFT JOIN customer ON c_custkey = clicks.user_id
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN part ON p_partkey = k
LEFT JOIN suppliers ON l_partkey = k
