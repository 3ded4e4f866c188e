"""Reports on lines, vehicles, stations and locations, computed from the base layer."""
