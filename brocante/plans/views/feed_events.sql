-- The visible lines of the feed with their event fields. Times are UTC, without zone.
SELECT
    file_name,
    line_no,
    line,
    body IS NOT NULL AS is_object,
    body ->> 'timestamp' AS timestamp,
    body ->> 'user_id' AS user_id,
    body ->> 'user_city' AS user_city,
    body ->> 'product_id' AS product_id,
    body ->> 'product_cat' AS product_cat,
    body ->> 'seller_id' AS seller_id,
    body ->> 'action_type' AS action_type,
    CASE WHEN json_type(body, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (body ->> 'price')::DOUBLE
    END AS price,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]((0\d|1[0-7])([0-5]\d)?|18(00)?))')
        THEN make_timestamp(epoch_us(try_strptime(replace(timestamp, 'Z', '+00'), '%Y-%m-%dT%H:%M:%S%z')))
    END AS timestamp_ts,
    CASE WHEN action_type = 'ACHAT' THEN price ELSE 0 END AS earned,
    coalesce(timestamp_ts IS NOT NULL AND action_type IN ('AIME', 'VOUT', 'ACHAT'), false) AS is_valid,
    is_valid AND user_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AS is_clean
FROM (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS body
    FROM feed_lines
    WHERE file_name[1] NOT IN ('.', '_') AND regexp_matches(line, '[^\s\v\pZ]')
)
