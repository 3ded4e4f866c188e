"""Data quality reports on dropped, duplicate and invalid data in each layer."""
