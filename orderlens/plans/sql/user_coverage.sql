-- Share of (line, profile) rows of the left join that have a user level.
WITH j AS (
  SELECT s.user_level FROM order_lines l LEFT JOIN shoppers s ON l.user_id = s.user_id
)
SELECT CAST(count(*) AS BIGINT) AS joined_rows, CAST(count(user_level) AS BIGINT) AS covered_rows,
       100.0 * count(user_level) / count(*) AS coverage_pct
FROM j
