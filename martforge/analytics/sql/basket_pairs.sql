-- The pairs of products that share at least two baskets, with confidence and lift.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), contents AS (
    SELECT DISTINCT user_id, user_session, product_id FROM clean
    WHERE event_type = 'purchase' AND user_session IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets AS confidence_ab, count(*) / b.baskets AS confidence_ba,
       count(*) * (SELECT count(DISTINCT (user_id, user_session)) FROM contents) / (a.baskets * b.baskets) AS lift
FROM sized AS a JOIN sized AS b USING (user_id, user_session)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2
