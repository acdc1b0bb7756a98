-- File name of each saved page: company, '_', page padded to four digits, '.html'.
SELECT company, page, printf('%s_%04d.html', company, page) AS file_name
FROM (SELECT DISTINCT company, page FROM forum_pages)
