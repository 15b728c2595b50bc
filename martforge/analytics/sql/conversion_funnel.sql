-- Viewed, carted and bought journeys per category, for heavy users and for the rest.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), heavy AS (
    SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50
), with_view AS (
    SELECT *, (user_id, user_session, category_id, product_id) AS journey,
           min(event_time) FILTER (event_type = 'view') OVER (PARTITION BY journey) AS viewed_at
    FROM clean WHERE event_time IS NOT NULL AND user_session IS NOT NULL
), with_cart AS (
    SELECT *, min(event_time) FILTER (event_type = 'cart' AND event_time >= viewed_at)
              OVER (PARTITION BY journey) AS carted_at
    FROM with_view WHERE viewed_at IS NOT NULL
)
SELECT category_id, user_id IN (SELECT user_id FROM heavy) AS is_heavy,
       count(DISTINCT journey) AS viewed,
       count(DISTINCT journey) FILTER (carted_at IS NOT NULL) AS carted,
       count(DISTINCT journey) FILTER (event_type = 'purchase' AND event_time >= carted_at) AS bought,
       carted / viewed AS cart_rate, bought / nullif(carted, 0) AS buy_rate
FROM with_cart GROUP BY 1, 2
