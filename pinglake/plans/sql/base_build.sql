SELECT * EXCLUDE (run, tie) FROM ${kept_records}
