-- Mean unit price of left-joined lines per non-NULL level of four demographics.
WITH j AS (
  SELECT l.final_unit_price, s.gender, s.age, s.marital_status, CAST(s.education AS VARCHAR) AS education
  FROM order_lines l LEFT JOIN shoppers s ON l.user_id = s.user_id
)
SELECT 'gender' AS dimension, gender AS level, avg(final_unit_price) AS mean_price
FROM j WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'age', age, avg(final_unit_price) FROM j WHERE age IS NOT NULL GROUP BY age
UNION ALL
SELECT 'marital_status', marital_status, avg(final_unit_price)
FROM j WHERE marital_status IS NOT NULL GROUP BY marital_status
UNION ALL
SELECT 'education', education, avg(final_unit_price) FROM j WHERE education IS NOT NULL GROUP BY education
