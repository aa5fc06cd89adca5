-- The newest stored version of each window. Times are UTC, without zone.
SELECT
    make_timestamp(epoch_us(window_start)) AS window_start,
    make_timestamp(epoch_us(window_end)) AS window_end,
    nb_events, nb_aime, nb_vout, nb_achat, revenue, batch_id,
    count(DISTINCT batch_id) OVER (PARTITION BY log.window_start, log.window_end) AS nb_versions
FROM stored_windows AS log
QUALIFY row_number() OVER (PARTITION BY log.window_start, log.window_end ORDER BY batch_id DESC) = 1
