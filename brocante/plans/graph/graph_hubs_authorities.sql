WITH RECURSIVE purchases(role, id, partner_role, partner) AS (
    SELECT 'BUYER', user_id, 'SELLER', seller_id FROM clean_events WHERE action_type = 'ACHAT'
    UNION
    SELECT 'SELLER', seller_id, 'BUYER', user_id FROM clean_events WHERE action_type = 'ACHAT'
),
scores(half_step, role, id, score) AS (
    SELECT DISTINCT 0, role, id, 1::DOUBLE FROM purchases WHERE role = 'BUYER'
    UNION ALL
    SELECT half_step + 1, partner_role, partner, sum(score) / sum(sum(score)) OVER ()
    FROM scores JOIN purchases USING (role, id)
    WHERE half_step < 40
    GROUP BY half_step, partner_role, partner
)
SELECT role, id, score FROM scores WHERE half_step >= 39
