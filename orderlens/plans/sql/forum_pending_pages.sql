-- Page numbers 1..999 before a known end that are not archived.
WITH a AS (
  SELECT DISTINCT company, page FROM forum_pages
), e AS (
  SELECT company, min(page) AS end_page FROM forum_pages WHERE strpos(html, '404 Not Found') > 0 GROUP BY company
), c AS (
  SELECT co.company, unnest(generate_series(1, least(999, coalesce(e.end_page - 1, 999)))) AS page
  FROM (SELECT DISTINCT company FROM forum_pages) co LEFT JOIN e ON co.company = e.company
  WHERE least(999, coalesce(e.end_page - 1, 999)) >= 1
)
SELECT company, CAST(page AS INTEGER) AS page FROM c
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.company = c.company AND a.page = c.page)
