SELECT lo.load_id, lo.row_count AS recorded, coalesce(s.n, 0) AS stored, lo.row_count = coalesce(s.n, 0) AS matches
FROM loads lo
LEFT JOIN (SELECT load_id, count(*) AS n FROM ledger GROUP BY load_id) s ON s.load_id = lo.load_id
