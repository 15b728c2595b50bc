-- Each product's longest stretches of days with the same most frequent price.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), daily AS (
    SELECT product_id, event_time::DATE AS day, price FROM clean WHERE event_time IS NOT NULL
    GROUP BY product_id, day, price
    QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY count(*) DESC, price) = 1
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY day) AS stretch
    FROM daily
)
SELECT product_id, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY product_id ORDER BY min(day)) AS valid_to,
       price, count(*) AS days_seen
FROM stretches GROUP BY product_id, price, stretch
