SELECT * FROM ads WHERE batch_id > 20
