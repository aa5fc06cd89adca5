-- Valid events that name their user, product and seller.
SELECT *
FROM valid_events
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
