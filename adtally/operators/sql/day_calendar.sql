WITH {{_calendar}}
SELECT day FROM cal
