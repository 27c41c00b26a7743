-- ratings_from_events: expected result as DuckDB SQL over views named after the tables.
WITH e AS (
  SELECT user_id, json_extract_string(props, '$.k') AS k,
    CASE event_type WHEN 'purchase' THEN 5.0 WHEN 'signup' THEN 4.0 WHEN 'click' THEN 3.0 WHEN 'view' THEN 2.0 WHEN 'error' THEN 1.0 END AS rating,
    epoch_us(CAST(ts AS TIMESTAMP)) // 1000000 AS ts
  FROM events
)
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(k AS INTEGER) AS item_id, CAST(rating AS DOUBLE) AS rating, ts
FROM e WHERE rating IS NOT NULL AND user_id BETWEEN -2147483648 AND 2147483647
  AND regexp_full_match(k, '-?[0-9]+') AND TRY_CAST(k AS INTEGER) IS NOT NULL
