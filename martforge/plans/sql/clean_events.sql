-- Every event that has a user, a product, a category and a price.
SELECT * FROM shop_events
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
