-- Price statistics of the on-time events per hour and category.
WITH on_time AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
      AND load_date - event_time::DATE BETWEEN 0 AND 3
)
SELECT date_trunc('hour', event_time) AS hour_start, category_id, count(*) AS total_events,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
FROM on_time GROUP BY ALL
