WITH steps AS (SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS previous_id FROM loads),
held AS (SELECT load_id, client_name, count(*) AS debts, sum(remaining_amount) AS remaining FROM ledger GROUP BY ALL),
names AS (SELECT s.load_id, s.previous_id, h.client_name FROM steps s JOIN held h ON h.load_id = s.load_id
          UNION SELECT s.load_id, s.previous_id, h.client_name FROM steps s JOIN held h ON h.load_id = s.previous_id)
SELECT n.load_id, n.client_name, coalesce(h.debts, 0) AS debts,
       coalesce(h.remaining, 0)::DECIMAL(38,6) AS remaining,
       coalesce(p.remaining, 0)::DECIMAL(38,6) AS previous_remaining,
       (coalesce(h.remaining, 0) - coalesce(p.remaining, 0))::DECIMAL(38,6) AS change
FROM names n
LEFT JOIN held h ON h.load_id = n.load_id AND h.client_name IS NOT DISTINCT FROM n.client_name
LEFT JOIN held p ON p.load_id = n.previous_id AND p.client_name IS NOT DISTINCT FROM n.client_name
