-- Each delivery's incomplete, late and repeated rows.
WITH judged AS (
    SELECT *,
           user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price) AS is_clean,
           row_number() OVER (
               PARTITION BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
                            user_session
               ORDER BY load_date
           ) AS copy_no
    FROM shop_events
)
SELECT load_date, count(*) AS total_rows,
       count(*) - count(user_id) AS no_user, count(*) - count(product_id) AS no_product,
       count(*) - count(category_id) AS no_category, count(*) FILTER (price IS NULL OR isnan(price)) AS no_price,
       count(*) FILTER (is_clean) AS clean_rows, count(*) FILTER (is_clean AND price <= 0) AS nonpositive_prices,
       count(*) FILTER (event_time::DATE < load_date) AS late_rows, count(*) FILTER (copy_no > 1) AS repeated_rows
FROM judged GROUP BY load_date
