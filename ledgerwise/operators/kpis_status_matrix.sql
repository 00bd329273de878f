WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
),
o AS (SELECT * FROM (VALUES ('all'), ('active'), ('settled')) t(option)),
k AS (
  SELECT o.option,
         count(c.id) AS total_count,
         CAST(coalesce(sum(c.debt_amount), 0) AS DECIMAL(38,6)) AS total_debt,
         CAST(coalesce(sum(c.paid_amount), 0) AS DECIMAL(38,6)) AS total_paid,
         CAST(coalesce(sum(c.remaining_amount), 0) AS DECIMAL(38,6)) AS total_remaining,
         count(c.id) FILTER (WHERE c.status = 'SIM') AS settled_count,
         count(c.id) FILTER (WHERE c.status = 'NAO') AS active_count
  FROM o LEFT JOIN cur c
    ON o.option = 'all' OR (o.option = 'active' AND c.status = 'NAO') OR (o.option = 'settled' AND c.status = 'SIM')
  GROUP BY o.option
)
SELECT option, total_count, total_debt, total_paid, total_remaining, settled_count, active_count,
       CASE WHEN CAST(total_debt AS DOUBLE) <= 0 THEN CASE WHEN CAST(total_paid AS DOUBLE) > 0 THEN 100.0 ELSE 0.0 END ELSE greatest(0.0, least(100.0, CAST(total_paid AS DOUBLE) / CAST(total_debt AS DOUBLE) * 100.0)) END AS pct_paid,
       CASE WHEN total_count > 0 THEN CAST(settled_count AS DOUBLE) / total_count * 100.0 END AS settled_share,
       CASE WHEN total_count > 0 THEN CAST(active_count AS DOUBLE) / total_count * 100.0 END AS active_share
FROM k
