WITH pairs AS (
  UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM stored_orders) ON COLUMNS(*) INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS row_count FROM pairs WHERE value IS NOT NULL GROUP BY ALL),
n AS (SELECT column_name FROM c GROUP BY column_name HAVING count(*) <= 100)
SELECT c.* FROM c JOIN n USING (column_name)
