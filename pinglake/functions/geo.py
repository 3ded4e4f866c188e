"""Distances and grid cells. A point is a struct with `latitude` and `longitude` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# Metres per degree in the planar projection of the service area.
METRES_PER_DEGREE_LATITUDE = 111_195.0
METRES_PER_DEGREE_LONGITUDE = 102_430.0


def position() -> Column:
    """Build a point from the row's coordinate columns."""
    return F.struct("latitude", "longitude")


def great_circle_m(a: Column, b: Column) -> Column:
    """Return the haversine distance between two points, in metres."""
    sin_half_dlat = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    return F.asin(F.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)) * (
        2 * EARTH_RADIUS_M
    )


def _planar_offset_m(origin: Column, point: Column) -> tuple[Column, Column]:
    return (
        (point["longitude"] - origin["longitude"]) * METRES_PER_DEGREE_LONGITUDE,
        (point["latitude"] - origin["latitude"]) * METRES_PER_DEGREE_LATITUDE,
    )


def planar_distance_m(a: Column, b: Column) -> Column:
    """Return the planar distance between two points, in metres."""
    return F.hypot(*_planar_offset_m(a, b))


def fraction_along_segment(point: Column, start: Column, end: Column) -> Column:
    """Project a point onto a segment and return its position, clamped to 0 (start) and 1 (end)."""
    x, y = _planar_offset_m(start, point)
    dx, dy = _planar_offset_m(start, end)
    projection = F.coalesce(
        F.try_divide(x * dx + y * dy, dx * dx + dy * dy), F.lit(0.0)
    )
    return F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))


def distance_to_segment_m(point: Column, start: Column, end: Column) -> Column:
    """Return the planar distance in metres from a point to a possibly zero-length segment."""
    x, y = _planar_offset_m(start, point)
    dx, dy = _planar_offset_m(start, end)
    fraction = fraction_along_segment(point, start, end)
    return F.sqrt((x - fraction * dx) ** 2 + (y - fraction * dy) ** 2)


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return `cell_y` and `cell_x` of the grid cell containing the row's position."""
    return [
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_x"),
    ]
