WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
)
SELECT count(*) = 0 AS snapshot_empty, count(*) = 0 AS filtered_empty FROM cur
