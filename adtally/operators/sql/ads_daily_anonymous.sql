WITH {{_daily}}
SELECT * EXCLUDE (route) FROM daily_routed WHERE route = 'anonymous'
