SELECT
    (row_number() OVER (ORDER BY window_start DESC, window_end DESC))::INT AS position,
    * EXCLUDE (batch_id, nb_versions)
FROM current_windows
QUALIFY position <= 20
