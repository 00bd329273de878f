WITH rep AS (SELECT id FROM ledger GROUP BY id HAVING count(*) > 1)
SELECT l.load_id,
       coalesce(l.load_id IN (SELECT load_id FROM loads WHERE load_id IS NOT NULL), false) AS recorded,
       count(*) AS rows,
       count(*) FILTER (WHERE l.client_name IS NULL) AS null_names,
       count(*) FILTER (WHERE l.status IS NULL OR l.status NOT IN ('SIM', 'NAO')) AS bad_status,
       count(DISTINCT CASE WHEN l.id IN (SELECT id FROM rep) THEN l.id END) AS repeated_ids
FROM ledger l
GROUP BY l.load_id
