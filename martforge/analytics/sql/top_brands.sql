-- Each category's top five brands among heavy users.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), heavy AS (
    SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50
), brands AS (
    SELECT category_id, nullif(lower(trim(brand, ' ')), '') AS brand, count(*) AS whale_interactions,
           count(DISTINCT product_id) AS products, sum(count(*)) OVER (PARTITION BY category_id) AS in_category
    FROM clean SEMI JOIN heavy USING (user_id) GROUP BY 1, 2
)
SELECT category_id, brand, whale_interactions, products,
       rank() OVER (PARTITION BY category_id ORDER BY whale_interactions DESC)::INT AS rank,
       whale_interactions / in_category AS share
FROM brands WHERE brand IS NOT NULL QUALIFY rank <= 5
