-- The pairs of products with five or more users each whose audiences overlap by a quarter or more.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), audiences AS (
    SELECT product_id, user_id, count(*) OVER (PARTITION BY product_id) AS users
    FROM clean GROUP BY product_id, user_id QUALIFY users >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_users,
       count(*) / (a.users + b.users - count(*)) AS similarity
FROM audiences AS a JOIN audiences AS b USING (user_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.users, b.users HAVING similarity >= 0.25
