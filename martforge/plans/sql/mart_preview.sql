-- The first ten rows of the sorted mart.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), heavy AS (
    SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50
), ranked AS (
    SELECT category_id, product_id, count(*) AS whale_interactions,
           rank() OVER (PARTITION BY category_id ORDER BY count(*) DESC)::INT AS rank
    FROM clean SEMI JOIN heavy USING (user_id)
    GROUP BY category_id, product_id
), stats AS (
    SELECT category_id, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
           count(*) AS total_events
    FROM clean GROUP BY category_id
)
SELECT * FROM ranked JOIN stats USING (category_id)
WHERE rank <= 5
ORDER BY total_events DESC, category_id, rank, product_id
LIMIT 10
