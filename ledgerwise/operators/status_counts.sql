WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
)
SELECT count(*) AS total_count, count(*) FILTER (WHERE status = 'SIM') AS settled_count,
       count(*) FILTER (WHERE status = 'NAO') AS active_count
FROM cur
