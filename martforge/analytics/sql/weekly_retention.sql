-- The active users of each weekly cohort in each later week.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), weekly AS (
    SELECT user_id, date_trunc('week', event_time)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM clean WHERE event_time IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weekly GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT user_id) AS active_users,
       cohort_users, active_users / cohort_users AS retention
FROM weekly JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_since, cohort_users
