"""Sources and sinks: JSON polls, CSV landing files and the Parquet warehouse."""
