WITH k AS (SELECT load_id, 
  count(*) AS total_count,
  CAST(coalesce(sum(debt_amount), 0) AS DECIMAL(38,6)) AS total_debt,
  CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(38,6)) AS total_paid,
  CAST(coalesce(sum(remaining_amount), 0) AS DECIMAL(38,6)) AS total_remaining,
  count(*) FILTER (WHERE status = 'SIM') AS settled_count,
  count(*) FILTER (WHERE status = 'NAO') AS active_count FROM ledger GROUP BY load_id)
SELECT lo.load_id, lo.loaded_at,
       coalesce(k.total_count, 0) AS total_count,
       coalesce(k.total_debt, 0)::DECIMAL(38,6) AS total_debt,
       coalesce(k.total_paid, 0)::DECIMAL(38,6) AS total_paid,
       coalesce(k.total_remaining, 0)::DECIMAL(38,6) AS total_remaining,
       coalesce(k.settled_count, 0) AS settled_count,
       coalesce(k.active_count, 0) AS active_count,
       CASE WHEN CAST(coalesce(k.total_debt, 0) AS DOUBLE) <= 0 THEN CASE WHEN CAST(coalesce(k.total_paid, 0) AS DOUBLE) > 0 THEN 100.0 ELSE 0.0 END ELSE greatest(0.0, least(100.0, CAST(coalesce(k.total_paid, 0) AS DOUBLE) / CAST(coalesce(k.total_debt, 0) AS DOUBLE) * 100.0)) END AS pct_paid
FROM loads lo LEFT JOIN k ON k.load_id = lo.load_id
