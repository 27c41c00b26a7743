-- ratings_from_orders: expected result as DuckDB SQL over views named after the tables.
SELECT CAST(o_custkey AS INTEGER) AS user_id, CAST(l_partkey AS INTEGER) AS item_id,
  CAST(ceil(l_quantity / 10) AS DOUBLE) AS rating, epoch_us(CAST(o_orderdate AS TIMESTAMP)) // 1000000 AS ts
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey BETWEEN -2147483648 AND 2147483647 AND l_partkey BETWEEN -2147483648 AND 2147483647
  AND l_quantity IS NOT NULL
