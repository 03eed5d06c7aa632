"""School year and class dates per district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.plans.roster import Roster


def _tables_districts(r: Roster) -> DataFrame:
    return r.params.where(F.col("delivery") == F.lit("tables"))


def infer_school_year(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each district's school year: the first four characters of its first non-null
    schedule school year, else the running school year of ``as_of`` (default today)."""
    r = Roster.open(spark, root, as_of=as_of)
    return _tables_districts(r).select("district_code", F.col("year").cast("int").alias("year"), "source")


def map_academic_dates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Class start and end dates per district: from its school year, or the profile's fixed dates."""
    r = Roster.open(spark, root, as_of=as_of)
    return _tables_districts(r).select("district_code", F.col("year").cast("int").alias("year"), "start_date", "end_date")
