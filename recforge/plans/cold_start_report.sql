-- cold_start_report: expected result as DuckDB SQL over views named after the tables.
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
hist_f AS (
  SELECT log_file, line AS line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body,
    list_filter(regexp_split_to_array(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[,]+'), lambda x: x <> '') AS tk
  FROM history_lines
),
hist_t AS (
  SELECT log_file, line, body, len(tk) AS n,
    CASE WHEN regexp_full_match(tk[1], '[+-]?[0-9]+') THEN TRY_CAST(tk[1] AS INTEGER) END AS u,
    CASE WHEN regexp_full_match(tk[2], '[+-]?[0-9]+') THEN TRY_CAST(tk[2] AS INTEGER) END AS i,
    CASE WHEN regexp_full_match(tk[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*') AND isfinite(TRY_CAST(regexp_replace(tk[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(tk[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS r,
    CASE WHEN regexp_full_match(tk[4], '[+-]?[0-9]+') THEN TRY_CAST(tk[4] AS BIGINT) END AS t
  FROM hist_f
),
hist AS (
  SELECT log_file, line, body, u AS user_id, i AS item_id, r AS rating, t AS ts,
    CASE WHEN line IS NULL THEN 'null line' WHEN body = '' THEN 'blank line'
         WHEN n < 3 THEN 'too few fields' WHEN u IS NULL THEN 'bad user_id'
         WHEN i IS NULL THEN 'bad item_id' WHEN r IS NULL THEN 'bad rating' END AS reason
  FROM hist_t
),
msg_f AS (
  SELECT topic_partition, msg_offset, msg_time, msg_value AS line, regexp_replace(msg_value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body,
    list_filter(regexp_split_to_array(regexp_replace(msg_value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[,]+'), lambda x: x <> '') AS tk
  FROM rating_messages
),
msg_t AS (
  SELECT topic_partition, msg_offset, msg_time, line, body, len(tk) AS n,
    CASE WHEN regexp_full_match(tk[1], '[+-]?[0-9]+') THEN TRY_CAST(tk[1] AS INTEGER) END AS u,
    CASE WHEN regexp_full_match(tk[2], '[+-]?[0-9]+') THEN TRY_CAST(tk[2] AS INTEGER) END AS i,
    CASE WHEN regexp_full_match(tk[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*') AND isfinite(TRY_CAST(regexp_replace(tk[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(tk[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS r,
    CASE WHEN regexp_full_match(tk[4], '[+-]?[0-9]+') THEN TRY_CAST(tk[4] AS BIGINT) END AS t
  FROM msg_f
),
msg AS (
  SELECT topic_partition, msg_offset, msg_time, line, body, u AS user_id, i AS item_id, r AS rating, t AS ts,
    CASE WHEN line IS NULL THEN 'null line' WHEN body = '' THEN 'blank line'
         WHEN n < 3 THEN 'too few fields' WHEN u IS NULL THEN 'bad user_id'
         WHEN i IS NULL THEN 'bad item_id' WHEN r IS NULL THEN 'bad rating' END AS reason
  FROM msg_t
),
unified AS (
  SELECT 'export' AS source, user_id, item_id, rating, ts FROM lenient WHERE reason IS NULL
  UNION ALL SELECT 'history', user_id, item_id, rating, ts FROM hist WHERE reason IS NULL
  UNION ALL SELECT 'stream', user_id, item_id, rating, ts FROM msg WHERE reason IS NULL
),
f AS (
  SELECT u.source, u.user_id, u.item_id, uv.user_id IS NULL AS cu, iv.item_id IS NULL AS ci
  FROM unified u LEFT JOIN user_vectors uv ON u.user_id = uv.user_id LEFT JOIN item_vectors iv ON u.item_id = iv.item_id
)
SELECT source, count(*) AS n_rows, count(*) FILTER (WHERE cu) AS n_cold_user, count(*) FILTER (WHERE ci) AS n_cold_item,
  count(*) FILTER (WHERE cu OR ci) AS n_cold_any, count(DISTINCT user_id) FILTER (WHERE cu) AS n_users_cold,
  count(DISTINCT item_id) FILTER (WHERE ci) AS n_items_cold
FROM f GROUP BY source
