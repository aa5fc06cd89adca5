-- Events with a readable time and a known action, and the delivery in which they landed.
SELECT
    *,
    1 + (landed_at >= '2026-03-05')::INT + (landed_at >= '2026-03-09')::INT
      + (landed_at >= '2026-03-13')::INT AS delivery
FROM timed_events
WHERE timestamp_ts IS NOT NULL AND action_type IN ('AIME', 'VOUT', 'ACHAT')
