WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
),
k AS (SELECT coalesce(sum(debt_amount), 0) AS d, coalesce(sum(paid_amount), 0) AS p FROM cur)
SELECT CASE WHEN CAST(d AS DOUBLE) <= 0 THEN CASE WHEN CAST(p AS DOUBLE) > 0 THEN 100.0 ELSE 0.0 END ELSE greatest(0.0, least(100.0, CAST(p AS DOUBLE) / CAST(d AS DOUBLE) * 100.0)) END AS pct_paid FROM k
