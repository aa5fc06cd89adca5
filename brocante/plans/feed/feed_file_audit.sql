SELECT
    file_name,
    count(*) AS nb_lines,
    count(*) FILTER (NOT is_object) AS nb_malformed,
    count(*) FILTER (is_valid) AS nb_valid,
    min(timestamp_ts) FILTER (is_valid) AS oldest_event,
    max(timestamp_ts) FILTER (is_valid) AS newest_event,
    nullif(min(file_name) OVER (PARTITION BY list(line ORDER BY line_no)), file_name) AS copy_of
FROM feed_events
GROUP BY file_name
