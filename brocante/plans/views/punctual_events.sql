-- Events in those of their windows that the watermark had not closed when they were delivered.
SELECT windowed_events.*
FROM windowed_events
JOIN (
    SELECT
        delivery,
        max(max(timestamp_ts)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 2 MINUTE AS watermark
    FROM valid_events
    GROUP BY delivery
) USING (delivery)
WHERE watermark IS NULL OR window_end > watermark
