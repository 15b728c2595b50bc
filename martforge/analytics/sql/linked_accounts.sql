-- The groups of accounts that shared sessions connect. Each passes on the smallest id that it has met.
WITH RECURSIVE clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), logins AS (
    SELECT DISTINCT user_id, user_session FROM clean
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM logins AS a JOIN logins AS b USING (user_session)
    WHERE a.user_id <> b.user_id
), groups_met (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM clean
    UNION ALL
    SELECT other, min(changed.group_id)
    FROM groups_met AS changed JOIN links USING (user_id) JOIN recurring.groups_met AS known ON known.user_id = other
    WHERE changed.group_id < known.group_id GROUP BY other
)
SELECT user_id, group_id, count(*) OVER members AS group_users, (sum(events) OVER members)::BIGINT AS group_events,
       group_events > 50 AS group_is_heavy
FROM groups_met JOIN (SELECT user_id, count(*) AS events FROM clean GROUP BY user_id) USING (user_id)
WINDOW members AS (PARTITION BY group_id)
