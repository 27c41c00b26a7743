-- actual_vs_predicted: expected result as DuckDB SQL over views named after the tables.
WITH lenient_f AS (
  SELECT line_no, line AS line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body,
    list_filter(regexp_split_to_array(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[:]+'), lambda x: x <> '') AS tk
  FROM rating_lines
),
lenient_t AS (
  SELECT line_no, line, body, len(tk) AS n,
    CASE WHEN regexp_full_match(tk[1], '[+-]?[0-9]+') THEN TRY_CAST(tk[1] AS INTEGER) END AS u,
    CASE WHEN regexp_full_match(tk[2], '[+-]?[0-9]+') THEN TRY_CAST(tk[2] AS INTEGER) END AS i,
    CASE WHEN regexp_full_match(tk[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*') AND isfinite(TRY_CAST(regexp_replace(tk[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(tk[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS r,
    CASE WHEN regexp_full_match(tk[4], '[+-]?[0-9]+') THEN TRY_CAST(tk[4] AS BIGINT) END AS t
  FROM lenient_f
),
lenient AS (
  SELECT line_no, line, body, u AS user_id, i AS item_id, r AS rating, t AS ts,
    CASE WHEN line IS NULL THEN 'null line' WHEN body = '' THEN 'blank line'
         WHEN n < 3 THEN 'too few fields' WHEN u IS NULL THEN 'bad user_id'
         WHEN i IS NULL THEN 'bad item_id' WHEN r IS NULL THEN 'bad rating' END AS reason
  FROM lenient_t
),
dropc AS (
  SELECT l.line_no, l.user_id, l.item_id, CASE WHEN len(uv.features) = len(iv.features) AND NOT list_contains(list_transform(uv.features, lambda x: x IS NULL), true) AND NOT list_contains(list_transform(iv.features, lambda x: x IS NULL), true) THEN list_sum(list_transform(list_zip(uv.features, iv.features), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) END AS prediction
  FROM lenient l JOIN user_vectors uv ON l.user_id = uv.user_id JOIN item_vectors iv ON l.item_id = iv.item_id
  WHERE l.reason IS NULL
)
SELECT l.user_id, l.item_id, l.rating, d.prediction FROM lenient l JOIN dropc d ON l.user_id = d.user_id AND l.item_id = d.item_id WHERE l.reason IS NULL
