-- The number of rows after each step of the mart.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), heavy AS (
    SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50
), ranked AS (
    SELECT category_id, product_id, count(*) AS whale_interactions,
           rank() OVER (PARTITION BY category_id ORDER BY count(*) DESC)::INT AS rank
    FROM clean SEMI JOIN heavy USING (user_id)
    GROUP BY category_id, product_id
)
SELECT '0_load_data' AS step, count(*) AS row_count FROM clean
UNION ALL SELECT '1_category_baseline', count(DISTINCT category_id) FROM clean
UNION ALL SELECT '2_user_profiling', count(DISTINCT user_id) FROM clean
UNION ALL SELECT '3_whale_products', count(*) FROM ranked
UNION ALL SELECT '4_window_ranking', count(*) FROM ranked WHERE rank <= 5
