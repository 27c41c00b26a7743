-- recommend_all_items: expected result as DuckDB SQL over views named after the tables.
WITH scored AS (
  SELECT CAST(q.item_id AS INTEGER) AS qid, CAST(c.user_id AS INTEGER) AS cid, CASE WHEN len(q.features) = len(c.features) AND NOT list_contains(list_transform(q.features, lambda x: x IS NULL), true) AND NOT list_contains(list_transform(c.features, lambda x: x IS NULL), true) THEN list_sum(list_transform(list_zip(q.features, c.features), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) END AS score
  FROM item_vectors q, user_vectors c
  WHERE len(q.features) = 10 AND NOT list_contains(list_transform(q.features, lambda x: x IS NULL), true) AND len(c.features) = 10 AND NOT list_contains(list_transform(c.features, lambda x: x IS NULL), true) 
),
ranked AS (SELECT qid, cid, score, row_number() OVER (PARTITION BY qid ORDER BY score DESC, cid) AS rank FROM scored)
SELECT qid AS item_id, CAST(rank AS INTEGER) AS rank, cid AS user_id, score FROM ranked WHERE rank <= 10
