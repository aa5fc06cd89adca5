-- All interactions with their event time, null where unreadable. Times are UTC, without zone.
SELECT
    * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at),
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]((0\d|1[0-7])([0-5]\d)?|18(00)?))')
        THEN make_timestamp(epoch_us(try_strptime(replace(timestamp, 'Z', '+00'), '%Y-%m-%dT%H:%M:%S%z')))
    END AS timestamp_ts,
    CASE WHEN action_type = 'ACHAT' THEN price ELSE 0 END AS earned
FROM interactions
