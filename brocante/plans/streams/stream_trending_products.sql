WITH counts AS (
    SELECT date_trunc('hour', timestamp_ts) AS window_start, product_id, count(*) AS nb_events
    FROM clean_events
    GROUP BY ALL
)
SELECT
    this.window_start,
    (row_number() OVER (PARTITION BY this.window_start ORDER BY this.nb_events DESC, this.product_id))::INT
        AS position,
    this.product_id,
    this.nb_events,
    coalesce(previous.nb_events, 0) AS previous_events
FROM counts AS this
LEFT JOIN counts AS previous
    ON previous.product_id = this.product_id AND previous.window_start = this.window_start - INTERVAL 1 HOUR
QUALIFY position <= 5
