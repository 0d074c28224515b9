SELECT * FROM ads WHERE capture_date_time > TIMESTAMP '2019-11-20 00:00:00'
