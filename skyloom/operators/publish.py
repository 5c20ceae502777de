"""Sort observation rows into those fit for analysis and those to set aside."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import normalised_date
from ..schemas import DATA_COLUMNS, OBSERVATION_COLUMNS
from .hours import shows_other_hour


def row_fault() -> Column:
    """The first fault of an observation row on its own, or null."""
    return (F.when(normalised_date(F.col("source_date")).isNull(), "bad_date")
            .when(~F.coalesce(F.col("hour").between(0, 23), F.lit(False)), "bad_hour")
            .when(F.coalesce("city_id", F.lit("")) == "", "no_city")
            .when(reduce(and_, [F.col(c).isNull() for c in DATA_COLUMNS]), "no_data")
            .when(shows_other_hour(F.col("observation_time"), F.col("hour")), "wrong_hour"))


def judge_rows(rows: DataFrame) -> DataFrame:
    """Every row with ``reason``: null for the one valid row of each slot that is to be published.

    Of a slot's valid rows the one loaded first is taken; among equals, the one
    that comes first when columns are compared in table order, nulls first.  The
    others are a ``repeat``.  Each input partition first finds its own candidate
    of a slot, so a slot with very many rows is spread over tasks.
    """
    marked = rows.select(*OBSERVATION_COLUMNS, row_fault().alias("reason"), normalised_date(F.col("source_date")).alias("_day"),
                         F.spark_partition_id().alias("_group"))
    slot, order = ["reason", "_day", "city_id", "hour"], ["processing_time", *OBSERVATION_COLUMNS]
    place = lambda: F.row_number().over(Window.partitionBy(*slot, "_group").orderBy(*order))
    # Candidates meet in one group; all other rows stay where they are, so one plan judges every row once.
    candidates = marked.withColumn("_group", F.when(place() > 1, F.col("_group")).otherwise(-1))
    judged = candidates.withColumn("_place", place())
    repeat = F.when((F.col("_group") != -1) | (F.col("_place") > 1), "repeat")
    return judged.select(*OBSERVATION_COLUMNS, F.coalesce("reason", repeat).alias("reason"))
