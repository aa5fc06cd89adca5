-- The valid events of the feed, each with the delivery in which its file landed.
SELECT feed_events.*, delivery
FROM feed_events
JOIN (
    SELECT
        file_name,
        (1 + (min(landed_at) >= TIMESTAMPTZ '2026-03-16 01:30:00+00')::INT
           + (min(landed_at) >= TIMESTAMPTZ '2026-03-16 03:00:00+00')::INT
           + (min(landed_at) >= TIMESTAMPTZ '2026-03-16 04:30:00+00')::INT) AS delivery
    FROM feed_lines
    GROUP BY file_name
) USING (file_name)
WHERE is_valid
