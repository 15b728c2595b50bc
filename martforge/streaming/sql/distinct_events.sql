-- The on-time events without their copies.
WITH on_time AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
      AND load_date - event_time::DATE BETWEEN 0 AND 3
)
SELECT DISTINCT * EXCLUDE (load_date) FROM on_time
