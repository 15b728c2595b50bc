-- Later purchases of the mart's products and of everybody's favourites, per category.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), past AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) > 50 AS is_heavy FROM clean WHERE event_time < '2024-04-15'
), listed AS (
    SELECT category_id, product_id,
           bool_or(is_heavy) AND rank() OVER (PARTITION BY category_id ORDER BY count_if(is_heavy) DESC) <= 5 AS in_mart,
           rank() OVER (PARTITION BY category_id ORDER BY count(*) DESC) <= 5 AS is_popular
    FROM past GROUP BY category_id, product_id
), later AS (
    SELECT category_id, product_id, count(*) AS bought
    FROM clean WHERE event_time >= '2024-04-15' AND event_type = 'purchase' GROUP BY ALL
)
SELECT category_id, count(*) FILTER (in_mart) AS mart_products, count(*) FILTER (is_popular) AS popular_products,
       coalesce(sum(bought), 0)::BIGINT AS purchases,
       coalesce(sum(bought) FILTER (in_mart), 0)::BIGINT AS mart_hits,
       coalesce(sum(bought) FILTER (is_popular), 0)::BIGINT AS popular_hits,
       mart_hits / nullif(purchases, 0) AS mart_hit_rate
FROM listed FULL JOIN later USING (category_id, product_id) GROUP BY category_id
