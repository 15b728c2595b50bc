-- Each heavy user's busiest 60 seconds.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), spans AS (
    SELECT *, count(event_time) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS in_span
    FROM clean
)
SELECT user_id, count(*) AS user_events, count(*) FILTER (event_type = 'purchase') AS purchases,
       max(in_span) AS peak_minute_events, peak_minute_events >= 30 AND purchases = 0 AS is_suspect
FROM spans GROUP BY user_id HAVING count(*) > 50
