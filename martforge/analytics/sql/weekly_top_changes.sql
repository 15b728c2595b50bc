-- The products that enter, stay in and leave each category's weekly top five.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), heavy AS (
    SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50
), weekly AS (
    SELECT *, date_trunc('week', event_time)::DATE AS week_start FROM clean WHERE event_time IS NOT NULL
), leaders AS (
    SELECT week_start, category_id, product_id,
           rank() OVER (PARTITION BY week_start, category_id ORDER BY count(*) DESC)::INT AS rank
    FROM weekly SEMI JOIN heavy USING (user_id)
    GROUP BY week_start, category_id, product_id QUALIFY rank <= 5
), previous AS (
    SELECT week_start + 7 AS week_start, category_id, product_id, rank AS previous_rank FROM leaders
)
SELECT week_start, category_id, product_id, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left' ELSE 'stayed' END AS movement
FROM leaders FULL JOIN previous USING (week_start, category_id, product_id)
WHERE week_start IN (SELECT week_start FROM weekly)
