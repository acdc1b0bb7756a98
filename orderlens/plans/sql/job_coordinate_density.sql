-- Distinct listed jobs per one-degree cell of longitude and latitude.
WITH ok AS (
  SELECT response_id, fetched_at, body FROM job_payloads
  WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
), occ AS (
  SELECT response_id, fetched_at,
         unnest(CASE WHEN json_type(body, '$.jobs') = 'ARRAY' THEN json_extract(body, '$.jobs[*]') END) AS j
  FROM ok
), o AS (
  SELECT response_id, fetched_at, TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) AS job_id,
         CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_extract(j, '$.data') END AS data
  FROM occ
), ranked AS (
  SELECT job_id, data,
         row_number() OVER (PARTITION BY job_id
                            ORDER BY data IS NOT NULL DESC, fetched_at DESC, response_id DESC) AS rn,
         count(DISTINCT response_id) OVER (PARTITION BY job_id) AS responses
  FROM o WHERE job_id IS NOT NULL
), listings AS (
  SELECT job_id,
         json_extract_string(data, '$.title') AS title,
         json_extract_string(data, '$.location') AS location,
         json_extract_string(data, '$.experienceLevel') AS experience_level,
         TRY_CAST(json_extract_string(data, '$.relevance') AS DOUBLE) AS relevance,
         TRY_CAST(lower(trim(json_extract_string(data, '$.isInternal'))) AS BOOLEAN) AS is_internal,
         CASE WHEN regexp_matches(json_extract_string(data, '$.postedDate'), '(Z|[+-]\d{2}:\d{2})$')
              THEN timezone('UTC', TRY_CAST(json_extract_string(data, '$.postedDate') AS TIMESTAMPTZ))
              ELSE TRY_CAST(json_extract_string(data, '$.postedDate') AS TIMESTAMP) END AS posted_at,
         TRY_CAST(json_extract_string(data, '$.longitude') AS DOUBLE) AS longitude,
         TRY_CAST(json_extract_string(data, '$.latitude') AS DOUBLE) AS latitude,
         CAST(responses AS BIGINT) AS responses
  FROM ranked WHERE rn = 1
)
SELECT CAST(floor(longitude) AS INTEGER) AS lon_cell, CAST(floor(latitude) AS INTEGER) AS lat_cell,
       CAST(count(job_id) AS BIGINT) AS jobs
FROM listings WHERE longitude IS NOT NULL AND latitude IS NOT NULL
GROUP BY 1, 2
