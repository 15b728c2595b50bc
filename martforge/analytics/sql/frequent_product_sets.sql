-- The sets of two or more products in at least 3, and one in 20,000, of the baskets.
WITH RECURSIVE clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), contents AS (
    SELECT DISTINCT user_id, user_session, product_id FROM clean
    WHERE event_type = 'purchase' AND user_session IS NOT NULL
), support AS (
    SELECT greatest(3, ceil(count(DISTINCT (user_id, user_session)) / 20000)) AS baskets FROM contents
), occurrences AS (
    SELECT user_id, user_session, [product_id] AS products FROM contents
    UNION ALL
    SELECT user_id, user_session, list_append(products, product_id) AS grown
    FROM occurrences JOIN contents USING (user_id, user_session)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT baskets FROM support)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, count(*) AS baskets
FROM occurrences WHERE len(products) > 1 GROUP BY products
