-- The buyers and products that are left when all with fewer than three links are peeled off.
WITH RECURSIVE clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), passes AS (
    SELECT DISTINCT user_id, product_id, false AS is_final FROM clean WHERE event_type = 'purchase'
    UNION ALL
    SELECT user_id, product_id, bool_and(stays) OVER () FROM (
        SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY product_id)) >= 3 AS stays
        FROM passes WHERE NOT is_final
    ) QUALIFY stays
)
SELECT 'user' AS member_kind, user_id AS member_id, count(*) AS core_links FROM passes WHERE is_final GROUP BY user_id
UNION ALL
SELECT 'product', product_id, count(*) FROM passes WHERE is_final GROUP BY product_id
