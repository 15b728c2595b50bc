-- Each buyer's scores from 1 to 5 for recency, frequency and spend.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), buyers AS (
    SELECT user_id, (max(max(event_time::DATE)) OVER () - max(event_time::DATE))::INT AS recency_days,
           count(DISTINCT event_time::DATE) AS purchase_days,
           sum(round(price::VARCHAR::DECIMAL(34, 18), 2) * 100)::BIGINT AS spend_cents
    FROM clean WHERE event_type = 'purchase' AND event_time IS NOT NULL AND isfinite(price) GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
