-- Three copies of the mart's input.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
)
SELECT user_id, product_id, category_id, price FROM (SELECT *, unnest([1, 2, 3]) FROM clean)
