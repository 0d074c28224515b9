WITH {{_daily}}
SELECT * FROM daily
