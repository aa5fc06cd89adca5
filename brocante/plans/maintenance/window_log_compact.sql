SELECT * FROM current_windows
