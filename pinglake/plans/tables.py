"""Warehouse table definitions: schemas, descriptions, storage layout and data quality checks."""

from dataclasses import replace

from pinglake.operators.checks import AcceptedValues, NotNull, Unique
from pinglake.schema import PING_KEY, PING_TYPES, REQUIRED_FIELDS, SPEED_CATEGORIES
from pinglake.sources.warehouse import Table, column

METRICS_KEY = ("data", "linha", "periodo_dia")

# Maps each exact-mean metric to its source column in the base layer.
MEAN_SOURCE_COLUMNS = {
    "velocidade_media": "velocidade",
    "delay_medio_segundos": "delay_segundos",
    "hodometro_medio": "hodometro",
}

_PING_DESCRIPTIONS = {
    "id_veiculo": "Code of the vehicle's tracker.",
    "linha": "Line that the vehicle reports to be serving.",
    "latitude": "Latitude of the fix, in degrees.",
    "longitude": "Longitude of the fix, in degrees.",
    "timestamp_gps": "Time of the fix by the tracker's clock, in UTC.",
    "velocidade": "Speed in km/h.",
    "sentido": "Direction of service: ida, volta or circular.",
    "vista": "Text of the route sign.",
    "placa": "Number plate.",
    "direcao": "Heading in degrees, clockwise from north.",
    "ignicao": "Ignition: 1 is on, 0 is off.",
    "hodometro": "Odometer reading in km.",
    "capacidade_pe": "Standing places.",
    "capacidade_sentado": "Seats.",
    "id_migracao_trajeto": "Id of the route in the legacy system.",
}
_NOT_NULL_CHECKS = tuple(
    NotNull(name) for name in (*REQUIRED_FIELDS, "etl_update_date")
)

FILE_ID = column("file_id", "bigint", "Landed file that the record came from.")
RECORD_NO = column("record_no", "bigint", "Place of the record in its file, from 1.")
RECORD_ID = column("record_id", "bigint", "Id that the loader gave the staged record.")
LOADED_AT = column(
    "loaded_at", "timestamp_ntz", "When the record's file was loaded, in UTC."
)
LOAD_NO = column("load_no", "int", "Load that last wrote the row.")

STAGING = Table(
    layer="staging",
    name="pings",
    description="Typed pings as they were landed, with their repeats and gaps.",
    columns=(
        *(
            column(name, dtype, _PING_DESCRIPTIONS[name])
            for name, dtype in PING_TYPES.items()
        ),
        column("etl_update_date", "timestamp_ntz", "When the feed was polled, in UTC."),
    ),
    checks=_NOT_NULL_CHECKS,
)
STAGING_FROM_FILES = replace(STAGING, columns=(FILE_ID, RECORD_NO, *STAGING.columns))
STAGING_HISTORY = replace(
    STAGING_FROM_FILES.plus(
        column(
            "capture_date",
            "date",
            "UTC date of the capture, or else of the file's folder.",
        )
    ),
    name="ping_history",
    description="All landed records ever, typed and compacted by capture date.",
    partition_by="capture_date",
)

BASE = Table(
    layer="trusted_base",
    name="pings",
    description="The latest complete version of each ping, with speed, delay and calendar labels.",
    columns=(
        *STAGING.pick("id_veiculo", "linha", "placa", "latitude", "longitude"),
        *STAGING.pick("velocidade", "direcao", "sentido", "vista"),
        column(
            "coordenadas_validas",
            "boolean",
            "Whether the fix lies in the service area.",
        ),
        *STAGING.pick("timestamp_gps"),
        column(
            "delay_segundos", "bigint", "Whole seconds from the fix to its capture."
        ),
        *STAGING.pick("ignicao", "hodometro", "capacidade_pe", "capacidade_sentado"),
        column("capacidade_total", "bigint", "Standing places plus seats."),
        *STAGING.pick("id_migracao_trajeto"),
        column(
            "categoria_velocidade", "string", "Speed category, from parado to rapido."
        ),
        column("data_gps", "date", "UTC date of the fix."),
        column("hora_gps", "bigint", "UTC hour of the fix."),
        column(
            "dia_semana",
            "bigint",
            "Weekday of the fix, from Sunday (1) to Saturday (7).",
        ),
        column("nome_dia_semana", "string", "English name of that weekday."),
        column(
            "periodo_dia", "string", "Day period: pico_manha, pico_tarde or fora_pico."
        ),
        *STAGING.pick("etl_update_date"),
    ),
    partition_by="data_gps",
    cluster_by=("linha", "id_veiculo", "timestamp_gps"),
    checks=(
        *_NOT_NULL_CHECKS,
        AcceptedValues("coordenadas_validas", (True, False)),
        AcceptedValues("categoria_velocidade", (*SPEED_CATEGORIES, "desconhecido")),
        AcceptedValues("periodo_dia", ("pico_manha", "pico_tarde", "fora_pico")),
        Unique(PING_KEY),
    ),
)

METRICS = Table(
    layer="trusted_processed",
    name="service_metrics",
    description="Fleet, speed, delay, capacity and odometer figures per day, line and day period.",
    columns=(
        column("data", "date", "Date of the pings."),
        *BASE.pick("linha", "periodo_dia"),
        column("qtd_veiculos", "bigint", "Different vehicles seen."),
        column("total_registros", "bigint", "Pings inside the service area."),
        column("velocidade_media", "double", "Mean speed in km/h."),
        column("velocidade_minima", "double", "Lowest speed in km/h."),
        column("velocidade_maxima", "double", "Highest speed in km/h."),
        *(
            column(
                f"veiculos_{name}s",
                "bigint",
                f"Pings, not vehicles, in the category {name}.",
            )
            for name in SPEED_CATEGORIES
        ),
        column("delay_medio_segundos", "double", "Mean seconds from fix to capture."),
        column("delay_maximo_segundos", "bigint", "Most seconds from fix to capture."),
        column("capacidade_media_frota", "double", "Mean places per ping."),
        column(
            "capacidade_total_frota",
            "bigint",
            "Places summed over pings, not vehicles.",
        ),
        column("hodometro_medio", "double", "Mean odometer reading in km."),
        *(
            column(
                f"pct_{name}s",
                "double",
                f"Percentage of all pings in the category {name}.",
            )
            for name in SPEED_CATEGORIES
        ),
        column(
            "etl_update_date",
            "timestamp_ntz",
            "Latest capture among the pings, in UTC.",
        ),
    ),
    partition_by="data",
    checks=(NotNull("data"), NotNull("etl_update_date"), Unique(METRICS_KEY)),
)
METRICS_BY_RUN = METRICS.plus(column("run_no", "int", "Run that last wrote the row."))
METRICS_BY_FOLDER = METRICS.plus(
    column(
        "folder_date",
        "date",
        "Date of the landing folder whose run last wrote the row.",
    )
)
METRICS_BY_LOAD = METRICS.plus(LOAD_NO)

FLEET_REGISTER = Table(
    layer="trusted_base",
    name="fleet_register",
    description="Each vehicle's plate and capacities, as registered or as last reported.",
    columns=(
        *STAGING.pick("id_veiculo", "placa", "capacidade_pe", "capacidade_sentado"),
        column(
            "updated_at",
            "timestamp_ntz",
            "When the values were last confirmed, in UTC.",
        ),
        column(
            "action", "string", "What the last merge did: inserted, updated or kept."
        ),
    ),
)

REJECTED_POLLS = Table(
    layer="quarantine",
    name="polls",
    description="Polls that failed or whose body could not be read.",
    columns=(
        column("poll_id", "bigint", "Id of the stored poll."),
        column("collector_id", "bigint", "Collector that made the poll."),
        column(
            "timestamp_captura", "timestamp_ntz", "When the feed was polled, in UTC."
        ),
        column("status", "string", "failed or malformed."),
        column(
            "reason", "string", "The request's error, or what is wrong with the body."
        ),
        column("payload", "string", "The response body."),
    ),
)
REJECTED_PINGS = Table(
    layer="quarantine",
    name="pings",
    description="Staged records that the base layer does not keep.",
    columns=(
        RECORD_ID,
        column("reason", "string", "The first missing required field, or superseded."),
        column("kept_record_id", "bigint", "The record that superseded this one."),
        column("copies", "bigint", "How often the record was staged."),
        *STAGING.columns,
        LOADED_AT,
    ),
)

CHECK_RESULTS = Table(
    layer="quality",
    name="check_results",
    description="Outcome of the layers' declared checks in the latest test run.",
    columns=(
        column("layer", "string", "Layer that was checked."),
        column("check_name", "string", "Kind of check."),
        column("column_name", "string", "Checked column, or several joined by commas."),
        column("failures", "bigint", "Failing rows, or repeated combinations."),
        column("passed", "boolean", "Whether nothing failed."),
    ),
)
