-- Facet entries of the latest ok response without a location: one row per key of each entry of
-- filter.experienceLevels.all and filter.locations.all, with the entry's 0-based position and the value as text.
WITH ok AS (
  SELECT response_id, fetched_at, body FROM job_payloads
  WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
    AND request_location IS NULL
), latest AS (
  SELECT response_id, body FROM ok ORDER BY fetched_at DESC, response_id DESC LIMIT 1
), facets AS (
  SELECT response_id, 'experienceLevels' AS facet, json_extract(body, '$.filter.experienceLevels.all') AS entries
  FROM latest
  UNION ALL
  SELECT response_id, 'locations', json_extract(body, '$.filter.locations.all') FROM latest
), entries AS (
  SELECT response_id, facet, entries,
         unnest(range(CASE WHEN json_type(entries) = 'ARRAY' THEN CAST(json_array_length(entries) AS BIGINT)
                           ELSE 0 END)) AS position
  FROM facets
), entry AS (
  SELECT response_id, facet, position, json_extract(entries, '$[' || position || ']') AS e FROM entries
), fields AS (
  SELECT response_id, facet, position, e, unnest(json_keys(e)) AS field FROM entry
)
SELECT response_id, facet, CAST(position AS INTEGER) AS position, field,
       json_extract_string(e, '$."' || field || '"') AS value
FROM fields
