WITH cur AS (
  SELECT * FROM ledger WHERE load_id = (SELECT max(load_id) FROM loads)
),
c AS (SELECT id, client_name, debt_amount, paid_amount, remaining_amount, term, status, load_id, count(*) AS n FROM cur GROUP BY id, client_name, debt_amount, paid_amount, remaining_amount, term, status, load_id),
r AS (SELECT id, client_name, debt_amount, paid_amount, remaining_amount, term, status, load_id, count(*) AS n FROM replica_ledger GROUP BY id, client_name, debt_amount, paid_amount, remaining_amount, term, status, load_id),
j AS (
  SELECT coalesce(c.n, 0) AS cn, coalesce(r.n, 0) AS rn
  FROM c FULL OUTER JOIN r ON c.id IS NOT DISTINCT FROM r.id AND c.client_name IS NOT DISTINCT FROM r.client_name AND c.debt_amount IS NOT DISTINCT FROM r.debt_amount AND c.paid_amount IS NOT DISTINCT FROM r.paid_amount AND c.remaining_amount IS NOT DISTINCT FROM r.remaining_amount AND c.term IS NOT DISTINCT FROM r.term AND c.status IS NOT DISTINCT FROM r.status AND c.load_id IS NOT DISTINCT FROM r.load_id
),
d AS (
  SELECT CAST(coalesce(sum(greatest(cn - rn, 0)), 0) AS BIGINT) AS only_current,
         CAST(coalesce(sum(greatest(rn - cn, 0)), 0) AS BIGINT) AS only_replica
  FROM j
)
SELECT only_current = 0 AND only_replica = 0 AS equal, only_current, only_replica FROM d
