WITH users AS (SELECT user_id, arg_min(plus, row_seq) FILTER (plus IS NOT NULL) AS plus FROM shoppers GROUP BY user_id),
counted AS (SELECT user_id, COUNT(*) AS n FROM click_log WHERE user_id <> '-' GROUP BY user_id)
SELECT plus, COUNT(*) AS num_users, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS clicks,
       COALESCE(SUM(n), 0) / COUNT(*) AS average_clicks
FROM users LEFT JOIN counted USING (user_id)
GROUP BY plus
