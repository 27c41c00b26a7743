-- recommend_audience: expected result as DuckDB SQL over views named after the tables.
WITH members AS (SELECT DISTINCT list_name, user_id FROM audience WHERE user_id IS NOT NULL),
scored AS (
  SELECT CAST(q.user_id AS INTEGER) AS qid, CAST(c.item_id AS INTEGER) AS cid, CASE WHEN len(q.features) = len(c.features) AND NOT list_contains(list_transform(q.features, lambda x: x IS NULL), true) AND NOT list_contains(list_transform(c.features, lambda x: x IS NULL), true) THEN list_sum(list_transform(list_zip(q.features, c.features), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) END AS score
  FROM user_vectors q, item_vectors c
  WHERE len(q.features) = 10 AND NOT list_contains(list_transform(q.features, lambda x: x IS NULL), true) AND len(c.features) = 10 AND NOT list_contains(list_transform(c.features, lambda x: x IS NULL), true) AND q.user_id IN (SELECT user_id FROM members)
),
ranked AS (SELECT qid, cid, score, row_number() OVER (PARTITION BY qid ORDER BY score DESC, cid) AS rank FROM scored)
SELECT m.list_name, r.qid AS user_id, CAST(r.rank AS INTEGER) AS rank, r.cid AS item_id, r.score
FROM ranked r JOIN members m ON m.user_id = r.qid WHERE r.rank <= 10
