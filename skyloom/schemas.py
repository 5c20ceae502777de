"""Declared schemas of the raw documents and of the observation table."""

from pyspark.sql import types as T

# Columns of the observation table, in declared order.  The last three are
# the slot, taken from the raw key, and are the default partition columns.
OBSERVATION_DDL = (
    "city_name STRING, region STRING, country STRING, latitude DOUBLE, "
    "longitude DOUBLE, timezone STRING, forecast_date STRING, "
    "timestamp_epoch BIGINT, observation_time STRING, temperature_c DOUBLE, "
    "temperature_f DOUBLE, humidity INT, pressure_mb DOUBLE, "
    "wind_speed_kph DOUBLE, precipitation_mm DOUBLE, cloud_cover INT, "
    "visibility_km DOUBLE, uv_index DOUBLE, processing_time TIMESTAMP, "
    "source_date STRING, city_id STRING, hour INT"
)
_SIMPLE_TYPES = {
    "STRING": T.StringType(), "DOUBLE": T.DoubleType(), "INT": T.IntegerType(),
    "BIGINT": T.LongType(), "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(), "BOOLEAN": T.BooleanType(),
}


def struct_of(ddl: str) -> T.StructType:
    """StructType of a flat ``name TYPE, ...`` list, built without a session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name]))
    return T.StructType(fields)


OBSERVATION_SCHEMA = struct_of(OBSERVATION_DDL)
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]

SLOT_COLUMNS = ["source_date", "city_id", "hour"]
DEFAULT_PARTITION_BY = tuple(SLOT_COLUMNS)

# The 18 columns copied from a document: location, first day, first hour.
DATA_COLUMNS = OBSERVATION_COLUMNS[:18]
# The 19 data columns of the table (document columns plus the load clock).
TABLE_DATA_COLUMNS = OBSERVATION_COLUMNS[:19]

# Only the fields the load reads, with the table's declared types.  Unknown
# fields in a document are ignored; missing ones read as null.
RAW_HOUR = T.StructType([
    T.StructField("time_epoch", T.LongType()),
    T.StructField("time", T.StringType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("temp_f", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("pressure_mb", T.DoubleType()),
    T.StructField("wind_kph", T.DoubleType()),
    T.StructField("precip_mm", T.DoubleType()),
    T.StructField("cloud", T.IntegerType()),
    T.StructField("vis_km", T.DoubleType()),
    T.StructField("uv", T.DoubleType()),
])
RAW_DAY = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("hour", T.ArrayType(RAW_HOUR)),
])
RAW_LOCATION = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("tz_id", T.StringType()),
])
RAW_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("location", RAW_LOCATION),
    T.StructField("forecast", T.StructType([
        T.StructField("forecastday", T.ArrayType(RAW_DAY)),
    ])),
])

# Fields of a document's hours that the load leaves out: column, place in the hour, type.
EXTRA_HOUR_FIELDS = (
    ("condition", "condition.text", T.StringType()),
    ("wind_dir", "wind_dir", T.StringType()),
    ("gust_kph", "gust_kph", T.DoubleType()),
    ("feels_like_c", "feelslike_c", T.DoubleType()),
    ("dewpoint_c", "dewpoint_c", T.DoubleType()),
    ("chance_of_rain", "chance_of_rain", T.IntegerType()),
)

# One object of the raw store: its key relative to the store root, its
# content as text and its last write time.
RAW_OBJECT_DDL = "path STRING, body STRING, modified_at TIMESTAMP"

REQUEST_DDL = "request_id BIGINT, payload STRING, received_at TIMESTAMP_NTZ"
JOB_DDL = "request_id BIGINT, job_pos INT, source_date STRING, hour INT"
LOCATION_DDL = "list_id BIGINT, city_pos INT, query_name STRING, city_id STRING"
FETCH_LOG_DDL = (
    "request_id BIGINT, job_pos INT, city_pos INT, query_name STRING, "
    "source_date STRING, hour INT, status INT, error STRING, "
    "attempted_at TIMESTAMP"
)
