-- ingest_rating_messages: expected result as DuckDB SQL over views named after the tables.
WITH msg_f AS (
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
)
SELECT topic_partition, msg_offset, user_id, item_id, rating, ts, msg_time FROM msg WHERE reason IS NULL
