"""Per-vehicle track analytics over time-ordered pings.

`pings` are the base rows inside the service area. Unconfigured trackers all send the same vehicle
ID, so that key can be heavily skewed; tracks are therefore processed in time buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions import geo
from pinglake.functions.text import normalise
from pinglake.functions.times import seconds_between, window_number, window_start
from pinglake.operators.ordered import with_previous
from pinglake.operators.polylines import POINTS_PER_TASK, with_simplification_flag
from pinglake.operators.rows import with_column_evaluated_once
from pinglake.operators.runs import Runs, earliest
from pinglake.schema import PING_KEY

# A longer interval between consecutive pings counts as a signal gap.
MAX_GAP_SECONDS = 600

# Maximum plausible bus speed between two pings, in km/h.
MAX_PLAUSIBLE_SPEED = 150


def steps(pings: DataFrame, *columns: str) -> DataFrame:
    """Return each ping with its vehicle's `previous` ping and the `seconds` and `km` since then."""
    track = pings.select(*PING_KEY, "latitude", "longitude", *columns)
    return with_previous(track, ["id_veiculo"], "timestamp_gps").withColumns(
        {
            "seconds": seconds_between(
                F.col("previous.timestamp_gps"), F.col("timestamp_gps")
            ),
            "km": geo.great_circle_m(F.col("previous"), geo.position()) / 1000,
        }
    )


def implied_speed() -> Column:
    """Return the speed in km/h implied by the distance and duration of a `steps` row."""
    return F.col("km") * 3600 / F.col("seconds")


def compute_daily_usage(pings: DataFrame) -> DataFrame:
    """Aggregate tracked and stationary time, lines served and GPS distance per vehicle and day."""
    is_same_day = F.col("previous.data_gps") == F.col("data_gps")
    is_tracked = is_same_day & (F.col("seconds") <= MAX_GAP_SECONDS)
    is_stationary = (
        is_tracked & (F.col("velocidade") == 0) & (F.col("previous.velocidade") == 0)
    )

    def sum_if(condition: Column, column_name: str) -> Column:
        return F.sum(F.when(condition, F.col(column_name)).otherwise(0.0))

    return (
        steps(pings, "data_gps", "linha", "velocidade")
        .groupBy("id_veiculo", "data_gps")
        .agg(
            F.count("*").alias("pings"),
            F.count_distinct("linha").alias("lines_served"),
            F.min("timestamp_gps").alias("first_seen"),
            F.max("timestamp_gps").alias("last_seen"),
            sum_if(is_tracked, "seconds").alias("tracked_seconds"),
            sum_if(is_stationary, "seconds").alias("standing_seconds"),
            sum_if(is_tracked, "km").alias("gps_km"),
        )
    )


def filter_in_service(pings: DataFrame) -> DataFrame:
    """Normalise the direction and keep the pings that have both a line and a direction."""
    normalised = with_column_evaluated_once(
        pings, "sentido", normalise(F.col("sentido"))
    )
    return normalised.dropna(subset=["linha", "sentido"])


def sessionize_trips(pings: DataFrame) -> DataFrame:
    """Group each vehicle's pings into trips with one line, one direction and no signal gap."""
    runs = Runs(
        *PING_KEY,
        constant=["linha", "sentido"],
        max_gap_seconds=MAX_GAP_SECONDS,
        figures={"velocidade": F.sum, "speeds": F.sum},
        point=["latitude", "longitude"],
        distance=geo.great_circle_m,
    )
    track = filter_in_service(pings).withColumn(
        "speeds", F.col("velocidade").isNotNull().cast("int")
    )
    return runs.number(track).select(
        "id_veiculo",
        F.col("run_no").alias("trip_no"),
        *runs.constant,
        "started_at",
        "ended_at",
        F.col("rows").alias("pings"),
        (F.col("length") / 1000).alias("distance_km"),
        F.try_divide("velocidade", "speeds").alias("mean_speed"),
    )


def detect_speed_episodes(
    pings: DataFrame, categories: Sequence[str] = ("parado", "rapido")
) -> DataFrame:
    """Find runs of two or more pings in which a vehicle stays in one of the speed categories."""
    runs = Runs(
        *PING_KEY,
        constant=["categoria_velocidade"],
        max_gap_seconds=MAX_GAP_SECONDS,
        figures={"linha": earliest, "ignition_on_pings": F.sum, "velocidade": F.max},
    )
    track = pings.withColumn(
        "ignition_on_pings", F.col("ignicao").eqNullSafe(1).cast("int")
    )
    episodes = runs.summarise(
        track, where=F.col("categoria_velocidade").isin(*categories)
    )
    return episodes.filter("rows >= 2").select(
        "id_veiculo",
        "started_at",
        "ended_at",
        "categoria_velocidade",
        "linha",
        F.col("rows").alias("pings"),
        "ignition_on_pings",
        F.col("velocidade").alias("top_speed"),
    )


def detect_tracker_faults(pings: DataFrame) -> DataFrame:
    """Detect signal gaps, implausible jumps and odometer decreases between consecutive pings."""
    previous_at = F.col("previous.timestamp_gps")
    is_same_day = previous_at.cast("date") == F.col("timestamp_gps").cast("date")
    odometer_decrease = F.col("previous.hodometro") - F.col("hodometro")
    fault_amounts = {
        "gap": F.when(
            is_same_day & (F.col("seconds") > MAX_GAP_SECONDS), F.col("seconds")
        ),
        "jump": F.when(implied_speed() > MAX_PLAUSIBLE_SPEED, implied_speed()),
        "odometer_back": F.when(odometer_decrease > 0, odometer_decrease),
    }
    fault_structs = [
        F.struct(
            F.lit(name).alias("fault"),
            previous_at.alias("previous_at"),
            amount.alias("amount"),
        )
        for name, amount in fault_amounts.items()
    ]
    candidates = steps(pings, "hodometro").select(
        *PING_KEY, F.inline(F.array(*fault_structs))
    )
    return candidates.filter(F.col("amount").isNotNull())


def simplify_tracks(
    pings: DataFrame, tolerance_m: float = 50, points_per_task: int = POINTS_PER_TASK
) -> DataFrame:
    """Flag the pings needed to keep each vehicle's simplified daily track within the tolerance."""
    x = (F.col("longitude") * geo.METRES_PER_DEGREE_LONGITUDE).alias("x")
    y = (F.col("latitude") * geo.METRES_PER_DEGREE_LATITUDE).alias("y")
    points = pings.select(
        F.struct("id_veiculo", "data_gps").alias("line"),
        F.struct("timestamp_gps", "latitude", "longitude", x, y).alias("point"),
    )
    flagged_points = with_simplification_flag(points, tolerance_m, points_per_task)
    return flagged_points.select("line.id_veiculo", "point.*", "kept").drop("x", "y")


def interpolate_minute_positions(pings: DataFrame) -> DataFrame:
    """Linearly interpolate each vehicle's position at every whole minute, skipping signal gaps."""
    ping_at = F.col("timestamp_gps")
    minute_at = F.col("minute_at")
    gap_seconds = F.col("seconds")
    start_at = F.when(
        gap_seconds <= MAX_GAP_SECONDS, F.col("previous.timestamp_gps")
    ).otherwise(ping_at)
    minute_numbers = F.explode(
        F.sequence(window_number(start_at, 60), window_number(ping_at, 60))
    )

    def observed_or_fill(name: str, fill_value: Column) -> Column:
        return (
            F.when(minute_at == ping_at, F.col(name)).otherwise(fill_value).alias(name)
        )

    def interpolate(name: str) -> Column:
        previous = F.col(f"previous.{name}")
        fraction = seconds_between(start_at, minute_at) / gap_seconds
        return observed_or_fill(name, previous + (F.col(name) - previous) * fraction)

    return (
        steps(pings, "linha")
        .withColumn("minute", minute_numbers)
        .withColumn("minute_at", window_start(F.col("minute"), 60))
        .filter((minute_at == ping_at) | (minute_at > start_at))
        .select(
            "id_veiculo",
            "minute_at",
            observed_or_fill("linha", F.col("previous.linha")),
            interpolate("latitude"),
            interpolate("longitude"),
            F.when(minute_at == ping_at, 0.0)
            .otherwise(gap_seconds)
            .alias("gap_seconds"),
        )
    )
