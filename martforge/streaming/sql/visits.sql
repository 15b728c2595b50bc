-- Each user's stretches of on-time events without a gap of more than 30 minutes.
WITH on_time AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
      AND load_date - event_time::DATE BETWEEN 0 AND 3
), gaps AS (
    SELECT *,
           event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS is_gap
    FROM on_time
), numbered AS (
    SELECT *, count(*) FILTER (is_gap) OVER (PARTITION BY user_id ORDER BY event_time) AS visit_no FROM gaps
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS spend
FROM numbered GROUP BY user_id, visit_no
