-- Orders, buyers and revenue per day, for heavy users and for the rest.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), marked AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) > 50 AS is_heavy FROM clean
), checks AS (
    SELECT user_id, is_heavy, event_time::DATE AS sale_day, count(*) AS bought, sum(price) AS paid,
           min(event_time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM marked WHERE event_type = 'purchase' AND event_time IS NOT NULL
    GROUP BY user_id, is_heavy, user_session, event_time
)
SELECT sale_day, is_heavy, sum(bought)::BIGINT AS items, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (sale_day = first_day) AS new_buyers, sum(paid) AS revenue,
       sum(paid) / count(*) AS mean_order_value
FROM checks GROUP BY sale_day, is_heavy
