-- Category statistics per event day.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
)
SELECT event_time::DATE AS event_day, category_id, count(*) AS total_events, count(DISTINCT user_id) AS users,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price, max(load_date) AS last_load_date
FROM clean WHERE event_time IS NOT NULL GROUP BY ALL
