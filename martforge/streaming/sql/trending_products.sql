-- Each category's top five products in the seven days from every date.
WITH on_time AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
      AND load_date - event_time::DATE BETWEEN 0 AND 3
), windowed AS (
    SELECT *, event_time::DATE - unnest(range(7))::INT AS window_start FROM on_time
)
SELECT window_start, category_id, product_id, count(*) AS interactions,
       rank() OVER (PARTITION BY window_start, category_id ORDER BY count(*) DESC)::INT AS rank
FROM windowed GROUP BY window_start, category_id, product_id QUALIFY rank <= 5
