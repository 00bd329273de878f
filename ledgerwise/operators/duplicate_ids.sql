SELECT 'ledger' AS table_name, id, count(*) AS copies FROM ledger GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'loads' AS table_name, load_id AS id, count(*) AS copies FROM loads GROUP BY load_id HAVING count(*) >= 2
