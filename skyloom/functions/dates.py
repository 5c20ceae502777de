"""Calendar dates and slot clocks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, month and day of one or two digits.
LENIENT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A local date-time written yyyy-MM-dd HH:mm, seconds optional.
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$"

# Offset of the ingestion clock from UTC, in seconds (UTC+05:30).
INGEST_CLOCK_OFFSET_SECONDS = 5 * 3600 + 30 * 60


def parse_lenient_date(col: Column) -> Column:
    """DATE of ``yyyy-M-d`` text that forms a real calendar date, else null.

    ``2024-5-7`` is accepted; ``2024-02-30``, ``2024-13-05`` and ``latest``
    are not.
    """
    return F.when(col.rlike(LENIENT_DATE_PATTERN), F.try_to_date(col, "yyyy-M-d"))


def normalised_date(col: Column) -> Column:
    """The date written ``yyyy-MM-dd``, or null when it is not a real date."""
    return F.date_format(parse_lenient_date(col), "yyyy-MM-dd")


def is_strict_date(col: Column) -> Column:
    """True for a real calendar date written zero-padded ``yyyy-MM-dd``."""
    return F.coalesce(col.rlike(STRICT_DATE_PATTERN) & parse_lenient_date(col).isNotNull(), F.lit(False))


def local_time(col: Column) -> Column:
    """TIMESTAMP_NTZ of ``yyyy-MM-dd HH:mm[:ss]`` text, null when unreadable.

    The value is a wall clock with no zone, so the session time zone never
    shifts its hour.
    """
    return F.when(col.rlike(LOCAL_TIME_PATTERN), col.try_cast("timestamp_ntz"))


def slot_hours(date_col: Column, hour_col: Column) -> Column:
    """Slot time as whole hours since 1970-01-01 00:00 on a plain clock."""
    return F.datediff(date_col, F.lit("1970-01-01").cast("date")) * 24 + hour_col


def hours_to_date(hours: Column) -> Column:
    """``yyyy-MM-dd`` text of a plain-clock hour count."""
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hours / 24).cast("int")), "yyyy-MM-dd")


def slot_epoch_seconds(date_col: Column, hour_col: Column, offset_seconds: int = INGEST_CLOCK_OFFSET_SECONDS) -> Column:
    """Epoch seconds of a slot's date and hour read on a UTC+offset clock."""
    return slot_hours(date_col, hour_col).cast("long") * 3600 - F.lit(offset_seconds)


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds, with fraction, of a TIMESTAMP (an instant)."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)
