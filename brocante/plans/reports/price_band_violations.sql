SELECT
    product_cat,
    min_price IS NOT NULL AS has_band,
    count(*) AS nb_events,
    count(*) FILTER (price IS NULL OR NOT isfinite(price)) AS nb_unpriced,
    count(*) FILTER (isfinite(price) AND price < min_price) AS nb_below,
    count(*) FILTER (isfinite(price) AND price > max_price) AS nb_above,
    coalesce(sum(earned) FILTER (isfinite(price) AND price NOT BETWEEN min_price AND max_price), 0)
        AS doubtful_revenue
FROM valid_events
LEFT JOIN price_bands USING (product_cat)
GROUP BY product_cat, has_band
