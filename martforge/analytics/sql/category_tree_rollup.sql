-- Statistics of the root and of every leading part of the category codes.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), nodes AS (
    SELECT *, unnest(generate_series(0, len(levels)))::INT AS depth
    FROM (SELECT *, coalesce(string_split(nullif(category_code, ''), '.'), []) AS levels FROM clean)
)
SELECT depth, coalesce(array_to_string(levels[1:depth], '.'), '') AS path, count(*) AS total_events,
       count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
FROM nodes GROUP BY ALL
