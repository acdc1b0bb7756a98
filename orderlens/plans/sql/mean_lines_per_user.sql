-- Mean raw lines per user: total rows over distinct users.
SELECT avg(n) AS mean_lines
FROM (SELECT user_id, count(*) AS n FROM order_lines WHERE user_id IS NOT NULL GROUP BY user_id)
