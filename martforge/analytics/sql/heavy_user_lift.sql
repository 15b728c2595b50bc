-- The heavy users' share of each product's events, against their share of all events.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), heavy AS (
    SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50
), per_user AS (
    SELECT category_id, product_id, user_id, user_id IN (SELECT user_id FROM heavy) AS is_heavy, count(*) AS events
    FROM clean GROUP BY category_id, product_id, user_id
)
SELECT category_id, product_id, sum(events)::BIGINT AS all_interactions,
       coalesce(sum(events) FILTER (is_heavy), 0)::BIGINT AS whale_interactions,
       count(*) FILTER (is_heavy) AS whale_users,
       whale_interactions / all_interactions
           / (SELECT sum(events) FILTER (is_heavy) / sum(events) FROM per_user) AS lift,
       max(events) FILTER (is_heavy) / whale_interactions AS top_user_share
FROM per_user GROUP BY category_id, product_id
