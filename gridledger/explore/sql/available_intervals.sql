SELECT * FROM status_intervals WHERE status IN ('OP', 'SB')
