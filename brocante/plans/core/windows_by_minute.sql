SELECT * FROM minute_activity
