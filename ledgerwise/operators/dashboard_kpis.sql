WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
),
k AS (SELECT 
  count(*) AS total_count,
  CAST(coalesce(sum(debt_amount), 0) AS DECIMAL(38,6)) AS total_debt,
  CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(38,6)) AS total_paid,
  CAST(coalesce(sum(remaining_amount), 0) AS DECIMAL(38,6)) AS total_remaining,
  count(*) FILTER (WHERE status = 'SIM') AS settled_count,
  count(*) FILTER (WHERE status = 'NAO') AS active_count FROM cur)
SELECT (SELECT count(*) FROM cur) AS base_count,
       total_count, total_debt, total_paid, total_remaining, settled_count, active_count,
       CASE WHEN CAST(total_debt AS DOUBLE) <= 0 THEN CASE WHEN CAST(total_paid AS DOUBLE) > 0 THEN 100.0 ELSE 0.0 END ELSE greatest(0.0, least(100.0, CAST(total_paid AS DOUBLE) / CAST(total_debt AS DOUBLE) * 100.0)) END AS pct_paid,
       CASE WHEN total_count > 0 THEN CAST(settled_count AS DOUBLE) / total_count * 100.0 END AS settled_share,
       CASE WHEN total_count > 0 THEN CAST(active_count AS DOUBLE) / total_count * 100.0 END AS active_share
FROM k
