-- The delivery with which each user passes 50 events.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), running AS (
    SELECT user_id, load_date, count(*) OVER (PARTITION BY user_id ORDER BY load_date) AS events FROM clean
)
SELECT user_id, min(load_date) AS heavy_since, min(events) AS events_by_then
FROM running WHERE events > 50 GROUP BY user_id
