"""Schema definitions for the input tables and the job output tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


BOARD_PAGES = schema(
    fetch_id=LONG,
    board=TEXT,
    run_date=DATE,
    page_no=INT,
    url=TEXT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    html=TEXT,
)

PAGE = schema(board=TEXT, run_date=DATE, page_no=INT)
PAGE_PROBLEMS = schema(
    PAGE, page_count=INT, url=TEXT, attempts=LONG, page_state=TEXT, last_status=INT
)
SHORT_ROWS = schema(PAGE, fetch_id=LONG, cells=ArrayType(TEXT))

BACKUP_FILES = schema(file_path=TEXT, modified_at=TIMESTAMP, csv_text=TEXT)
BAD_LINES = schema(file_path=TEXT, line=TEXT, fault=TEXT)

# The cells of a player's row on a board, left to right. "accuaracy" is the stored spelling.
RAW_COUNTS = (
    "points",
    "games_won",
    "kills",
    "assists",
    "deaths",
    "hs",
    "hits",
    "shots",
)
RAW_CELLS = ("cs_nick", *RAW_COUNTS, "accuaracy", "damage", "time_played")
RAW = schema(list_position=TEXT, **dict.fromkeys(RAW_CELLS, TEXT), fecha_proceso=TEXT)

CURATED = schema(
    list_position=LONG,
    nickname=TEXT,
    points=LONG,
    games_won=LONG,
    kills=LONG,
    assists=LONG,
    deaths=LONG,
    kda=DOUBLE,
    headshots=LONG,
    hits=LONG,
    shots=LONG,
    shot_acc_ratio=DOUBLE,
    headshot_acc_ratio=DOUBLE,
    dmg_done=LONG,
    dmg_per_hit=DOUBLE,
    days_played=LONG,
    hours_played=LONG,
    minutes_played=LONG,
    fecha_proceso=LONG,
)
CURATED_BY_MONTH = schema(CURATED, periodo=INT)
STATISTICS = tuple(
    name
    for name in CURATED.names
    if name not in ("list_position", "nickname", "fecha_proceso")
)

LEADERBOARD = schema(
    position=LONG,
    nombre_jugador=TEXT,
    partidas_ganadas_por_hora=DOUBLE,
    puntos_por_minuto=DOUBLE,
    kills_por_minuto=DOUBLE,
    kda=DOUBLE,
    dps=DOUBLE,
    efectividad_disparos=DOUBLE,
    efectividad_headshots=DOUBLE,
    calificacion=DOUBLE,
    fecha_actualizacion=LONG,
)

HISTORY_MONTHS = 3
# Output column prefix for each history metric; the month number is appended.
_HISTORY_PREFIXES = {
    "kda": "kda_mes_",
    "dps": "dps_mes_",
    "shot_acc_ratio": "efectividad_disparos_mes_",
    "headshot_acc_ratio": "efectividad_headshots_mes",
}
# Output column -> (metric, month number), where month 1 is the most recent.
HISTORY_COLUMNS = {
    f"{prefix}{month_number}": (metric, month_number)
    for metric, prefix in _HISTORY_PREFIXES.items()
    for month_number in range(1, HISTORY_MONTHS + 1)
}

AVERAGE_HOURS = "avg_horas_jugadas_ult_mes"
FINAL = schema(LEADERBOARD, **dict.fromkeys([AVERAGE_HOURS, *HISTORY_COLUMNS], DOUBLE))

REPLAYED_BOARDS = schema(
    board_date=LONG,
    nombre_jugador=TEXT,
    source_date=LONG,
    position=LONG,
    calificacion=DOUBLE,
)
