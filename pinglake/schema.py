"""Schema of a ping: a single position report from one vehicle."""

# Ping fields in landing order, with their data types in staging and downstream layers.
PING_TYPES = {
    "id_veiculo": "string",
    "linha": "bigint",
    "latitude": "double",
    "longitude": "double",
    "timestamp_gps": "timestamp_ntz",
    "velocidade": "double",
    "sentido": "string",
    "vista": "string",
    "placa": "string",
    "direcao": "double",
    "ignicao": "bigint",
    "hodometro": "double",
    "capacidade_pe": "bigint",
    "capacidade_sentado": "bigint",
    "id_migracao_trajeto": "bigint",
}
PING_FIELDS = tuple(PING_TYPES)

# Maps each field to its JSON key in the feed. Only five keys differ from the field name.
FEED_KEYS = {name: name for name in PING_FIELDS} | {
    "id_veiculo": "codigo",
    "timestamp_gps": "dataHora",
    "vista": "trajeto",
    "capacidade_pe": "capacidadePeVeiculo",
    "capacidade_sentado": "capacidadeSentadoVeiculo",
}

LANDING_COLUMNS = (*PING_FIELDS, "timestamp_captura")
STAGING_COLUMNS = (*PING_FIELDS, "etl_update_date")

# Deduplication key: rows that share it are versions of the same ping.
PING_KEY = ("id_veiculo", "timestamp_gps")

# A ping missing any of these fields cannot be placed on a vehicle's track.
REQUIRED_FIELDS = ("id_veiculo", "latitude", "longitude", "timestamp_gps")

# Categories for known speeds, ordered from stationary to fast.
SPEED_CATEGORIES = ("parado", "lento", "moderado", "rapido")
