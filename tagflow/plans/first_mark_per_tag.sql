SELECT * FROM mark_records
