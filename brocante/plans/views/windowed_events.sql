-- Each valid event once for each of its two one-minute windows.
SELECT
    valid_events.*,
    time_bucket(INTERVAL 30 SECOND, timestamp_ts) - to_seconds(back) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end
FROM valid_events, (VALUES (0), (30)) AS offsets(back)
