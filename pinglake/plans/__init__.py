"""The data layers (landing, staging, base, metrics) and the jobs that refresh them."""
