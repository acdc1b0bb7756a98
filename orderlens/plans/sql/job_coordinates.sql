-- Jobs of the latest ok first-page response for the default location, in array order, with their coordinates.
WITH ok AS (
  SELECT response_id, fetched_at, body FROM job_payloads
  WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
    AND request_location = 'Ashford,North Province,Freeland' AND request_page = 1
), latest AS (
  SELECT body FROM ok ORDER BY fetched_at DESC, response_id DESC LIMIT 1
), pos AS (
  SELECT body, unnest(range(CASE WHEN json_type(body, '$.jobs') = 'ARRAY' THEN CAST(json_array_length(body, '$.jobs') AS BIGINT)
                                 ELSE 0 END)) AS position
  FROM latest
), j AS (
  SELECT position, json_extract(body, '$.jobs[' || position || ']') AS job FROM pos
)
SELECT CAST(position AS INTEGER) AS position, TRY_CAST(json_extract_string(job, '$.id') AS BIGINT) AS job_id,
       TRY_CAST(json_extract_string(job, '$.data.longitude') AS DOUBLE) AS longitude,
       TRY_CAST(json_extract_string(job, '$.data.latitude') AS DOUBLE) AS latitude
FROM j
