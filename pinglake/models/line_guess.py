"""Impute a ping's line from its position and heading.

The model stores the most frequent line per grid cell and heading sector at several resolutions.
Each prediction uses the finest resolution that has training data for the ping's location.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.geo import grid_cell
from pinglake.operators.rows import keep_first_per_key
from pinglake.operators.skew import join_lookup
from pinglake.sources.warehouse import Table, column

# (cells per degree, heading sectors), from finest to coarsest. The last is a global fallback.
RESOLUTIONS = ((400, 8), (400, 1), (100, 1), (25, 1), (0, 1))

MODEL = Table(
    layer="models",
    name="line_guess",
    description="The commonest line per map cell and heading, at several resolutions.",
    columns=(
        column("resolution", "int", "Resolution, from 0 for the finest."),
        column("cell_y", "bigint", "Row of the map cell."),
        column("cell_x", "bigint", "Column of the map cell."),
        column(
            "sector", "bigint", "Heading sector clockwise from north, or -1 if unknown."
        ),
        column("guess", "bigint", "Line with the most training pings here."),
    ),
)
_LOCATION_KEY = ("resolution", "cell_y", "cell_x", "sector")


def fit(pings: DataFrame) -> DataFrame:
    """Fit the model on pings, all of which must have a non-null line."""
    location_keys = F.array(
        *[_location_key(resolution) for resolution in range(len(RESOLUTIONS))]
    )
    line_counts = (
        pings.select("linha", F.inline(location_keys))
        .groupBy(*_LOCATION_KEY, "linha")
        .count()
    )
    top_lines = keep_first_per_key(
        line_counts, _LOCATION_KEY, [F.desc("count"), "linha"]
    )
    return top_lines.select(*_LOCATION_KEY, F.col("linha").alias("guess"))


def predict(pings: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_linha`, which is null only if the model is empty."""
    scored, n_model_rows = pings, model.count()
    prediction_cols = [f"guess_{resolution}" for resolution in range(len(RESOLUTIONS))]
    for resolution, prediction_col in enumerate(prediction_cols):
        lookup = model.filter(F.col("resolution") == resolution)
        lookup = lookup.select(F.struct(*_LOCATION_KEY), "guess").toDF(
            "place", prediction_col
        )
        scored = scored.withColumn("place", _location_key(resolution))
        scored = join_lookup(scored, lookup, ["place"], n_model_rows, "left")
    return scored.select(
        *pings.columns, F.coalesce(*prediction_cols).alias("predicted_linha")
    )


def _location_key(resolution: int) -> Column:
    cells_per_degree, n_sectors = RESOLUTIONS[resolution]
    heading = F.when(F.col("direcao").between(0, 360), F.col("direcao"))
    sector = F.floor(heading * n_sectors / 360 + 0.5) % n_sectors
    return F.struct(
        F.lit(resolution).alias("resolution"),
        *grid_cell(cells_per_degree),
        F.coalesce(sector, F.lit(-1 if n_sectors > 1 else 0)).alias("sector"),
    )
