-- Responses that cannot be used: HTTP errors, then bodies that are not one JSON object; with the body length.
SELECT response_id, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'malformed' END AS reason,
       CAST(length(body) AS INTEGER) AS body_chars
FROM job_payloads
WHERE http_status <> 200 OR NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
