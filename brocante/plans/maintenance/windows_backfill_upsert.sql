SELECT fresh.*, CASE WHEN batch_id IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
FROM minute_activity AS fresh
LEFT JOIN current_windows USING (window_start, window_end)
UNION ALL
SELECT * EXCLUDE (batch_id, nb_versions), 'kept'
FROM current_windows
ANTI JOIN minute_activity USING (window_start, window_end)
