SELECT row_number() OVER (ORDER BY load_id DESC) AS position, load_id, loaded_at, source, row_count, backup_name
FROM loads
