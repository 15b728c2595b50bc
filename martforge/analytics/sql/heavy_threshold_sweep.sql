-- The size of the cohort and of the mart at five thresholds.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), thresholds AS (
    SELECT unnest([10, 25, 50, 100, 200]) AS threshold
), activity AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS user_events FROM clean)
    JOIN thresholds ON user_events > threshold
), leaders AS (
    SELECT threshold, category_id, product_id FROM activity GROUP BY threshold, category_id, product_id
    QUALIFY rank() OVER (PARTITION BY threshold, category_id ORDER BY count(*) DESC) <= 5
), kept AS (
    SELECT * FROM leaders SEMI JOIN (FROM leaders WHERE threshold = 50) USING (category_id, product_id)
)
SELECT threshold,
       (SELECT count(DISTINCT user_id) FROM activity WHERE threshold = this.threshold) AS heavy_users,
       (SELECT count(*) FROM activity WHERE threshold = this.threshold) AS heavy_events,
       (SELECT count(*) FROM leaders WHERE threshold = this.threshold) AS mart_rows,
       (SELECT count(*) FROM kept WHERE threshold = this.threshold) AS shared_rows
FROM thresholds AS this
