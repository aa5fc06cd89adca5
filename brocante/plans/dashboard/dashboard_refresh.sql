WITH newest AS (SELECT * FROM stored_kpis ORDER BY batch_id DESC LIMIT 1),
nodes AS (
    SELECT id FROM current_vertices WHERE id IN (SELECT unnest([src, dst]) FROM sampled_edges)
)
SELECT
    replace(format('{:,}', coalesce(max(total_events), 0)), ',', ' ') AS total_events,
    replace(format('{:,}', coalesce(max(total_achats), 0)), ',', ' ') AS total_achats,
    replace(format('{:,.2f} €', coalesce(max(revenue) FILTER (isfinite(revenue)), 0)), ',', ' ') AS revenue,
    replace(format('{:,}', coalesce(max(unique_users), 0)), ',', ' ') AS unique_users,
    replace(format('{:,}', coalesce(max(unique_products), 0)), ',', ' ') AS unique_products,
    replace(format('{:,}', coalesce(max(unique_sellers), 0)), ',', ' ') AS unique_sellers,
    (SELECT count(*) FROM nodes) AS node_count,
    (SELECT count(DISTINCT (src, dst)) FROM sampled_edges WHERE src IN (FROM nodes) AND dst IN (FROM nodes))
        AS edge_count,
    (SELECT least(count(*), 20) FROM current_windows) AS window_count,
    (SELECT max(window_start) FROM current_windows) AS newest_window_start
FROM newest
