"""Explicit schemas of the input tables and of the warehouse tables.

Every read names its schema, so digit-only ids such as ``007`` stay text and
no step depends on type inference.
"""

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, TS_NTZ, BIN = T.TimestampType(), T.TimestampNTZType(), T.BinaryType()


def struct_schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_ENTRY = struct_schema(("name", S), ("file", S), ("url", S), ("bytes", L), ("sha256", S))

# Delivered raw feed documents, one row per delivery.
FEED_PAYLOADS = struct_schema(
    ("delivery_id", L), ("run_id", S), ("feed", S), ("file_name", S),
    ("source_url", S), ("received_at", TS), ("mode", S), ("body", BIN),
)

# Run manifests, one row per landing of a run.
CAPTURE_RUNS = struct_schema(
    ("run_id", S), ("captured_at", TS), ("mode", S),
    ("sources", T.ArrayType(SOURCE_ENTRY, True)),
)

# Staged station information, one row per feed element per run.
STATION_LISTINGS = struct_schema(
    ("run_id", S), ("captured_at", TS), ("position", I), ("station_id", S),
    ("station_name", S), ("short_name", S), ("latitude", D), ("longitude", D),
    ("capacity", I), ("region_id", S), ("station_type", S),
    ("rental_methods", T.ArrayType(S, True)),
)

# Staged station status, flags as delivered text.
STATUS_LISTINGS = struct_schema(
    ("run_id", S), ("snapshot_at", TS), ("position", I), ("station_id", S),
    ("last_reported_at", TS), ("bikes_available", I), ("ebikes_available", I),
    ("bikes_disabled", I), ("docks_available", I), ("docks_disabled", I),
    ("is_installed", S), ("is_renting", S), ("is_returning", S),
)

# Status listings of loads that a later load of the run replaced.
EARLIER_STATUS_LOADS = struct_schema(("run_id", S), ("loaded_at", TS), *[(f.name, f.dataType) for f in STATUS_LISTINGS.fields[1:]])

# Staged weather, normally one row per run.
WEATHER_READINGS = struct_schema(
    ("run_id", S), ("observed_at", TS_NTZ), ("latitude", D), ("longitude", D),
    ("temperature_c", D), ("precipitation_mm", D), ("wind_speed_kmh", D),
)

# Station dimension (current state per station).
STATION_DIM = struct_schema(
    ("station_id", S), ("station_name", S), ("latitude", D), ("longitude", D),
    ("capacity", I), ("region_id", S), ("station_type", S),
    ("first_seen_at", TS), ("last_seen_at", TS),
)

STATION_DIM_HISTORY = struct_schema(
    ("station_id", S), ("valid_from", TS), ("valid_to", TS), ("station_name", S), ("latitude", D),
    ("longitude", D), ("capacity", I), ("region_id", S), ("station_type", S),
)

STATION_THRESHOLDS = struct_schema(("config_id", I), ("low_bike_threshold", I), ("low_dock_threshold", I))

# Typed status facts, one row per run and station.
STATUS_FACTS = struct_schema(
    ("run_id", S), ("snapshot_at", TS), ("station_id", S), ("last_reported_at", TS),
    ("bikes_available", I), ("ebikes_available", I), ("bikes_disabled", I),
    ("docks_available", I), ("docks_disabled", I),
    ("is_installed", B), ("is_renting", B), ("is_returning", B),
)

WEATHER_FACTS = WEATHER_READINGS

RUN_AUDIT = struct_schema(
    ("run_id", S), ("loaded_at", TS), ("source_mode", S),
    ("station_rows", I), ("status_rows", I), ("weather_rows", I),
)

# Input tables by name.
INPUT_TABLES = {
    "feed_payloads": FEED_PAYLOADS,
    "capture_runs": CAPTURE_RUNS,
    "station_listings": STATION_LISTINGS,
    "status_listings": STATUS_LISTINGS,
    "earlier_status_loads": EARLIER_STATUS_LOADS,
    "weather_readings": WEATHER_READINGS,
    "station_registry": STATION_DIM,
    "station_thresholds": STATION_THRESHOLDS,
}

STATUS_COUNT_COLUMNS = (
    "bikes_available", "ebikes_available", "bikes_disabled", "docks_available", "docks_disabled",
)
FLAG_COLUMNS = ("is_installed", "is_renting", "is_returning")
STATION_ATTRIBUTES = ("station_name", "latitude", "longitude", "capacity", "region_id", "station_type")
