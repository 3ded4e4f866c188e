SELECT * EXCLUDE (sentido) FROM ${visits_with_direction}
