-- Archived pages before each company's first page containing '404 Not Found'.
WITH a AS (
  SELECT company, page, arg_min(html, fetched_at) AS html FROM forum_pages GROUP BY company, page
), e AS (
  SELECT company, min(page) AS end_page FROM a WHERE strpos(html, '404 Not Found') > 0 GROUP BY company
)
SELECT a.company, a.page, a.html FROM a LEFT JOIN e ON a.company = e.company
WHERE e.end_page IS NULL OR a.page < e.end_page
