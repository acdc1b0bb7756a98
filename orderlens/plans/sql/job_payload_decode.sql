-- Each landed response: 'http_error' unless status 200, else 'malformed' unless the body is one JSON object,
-- else 'ok' with its totalCount and the length of its jobs array.
WITH c AS (
  SELECT *, CASE WHEN http_status <> 200 THEN 'http_error'
                 WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN 'ok'
                 ELSE 'malformed' END AS status
  FROM job_payloads
)
SELECT response_id, request_location, request_page, fetched_at, status,
       CASE WHEN status = 'ok' THEN TRY_CAST(json_extract_string(body, '$.totalCount') AS BIGINT) END AS total_count,
       CASE WHEN status = 'ok' THEN
         CASE WHEN json_type(body, '$.jobs') = 'ARRAY' THEN CAST(json_array_length(body, '$.jobs') AS INTEGER) END
       END AS jobs
FROM c
