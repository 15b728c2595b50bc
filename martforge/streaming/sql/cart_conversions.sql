-- Each distinct cart event with the first purchase of the product within the hour.
WITH on_time AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
      AND load_date - event_time::DATE BETWEEN 0 AND 3
)
SELECT cart.user_id, cart.product_id, cart.event_time AS cart_time, min(purchase.event_time) AS purchase_time,
       purchase_time IS NOT NULL AS converted
FROM (FROM on_time WHERE event_type = 'cart') AS cart
LEFT JOIN (FROM on_time WHERE event_type = 'purchase') AS purchase
       ON purchase.user_id = cart.user_id AND purchase.product_id = cart.product_id
      AND purchase.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 60 MINUTE
GROUP BY cart.user_id, cart.product_id, cart.event_time
