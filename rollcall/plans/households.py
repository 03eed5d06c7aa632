"""Students who share contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import blank_to_null
from rollcall.operators.components import connected_components
from rollcall.session import written
from rollcall.sources.landing import read_landing


def households(spark: SparkSession, root: str) -> DataFrame:
    """Every student's household: students linked by contacts' email addresses, directly or through others.

    ``household`` is its first student number.  Names of contacts play no part.
    """
    tables = read_landing(spark, root).tables
    student, household = ["district_code", "student_number"], ["district_code", "household"]
    contacts = tables["emergency_contacts"].where("student_number IS NOT NULL")
    addresses = written(contacts.select(*student, F.lower(blank_to_null("email_address")).alias("address")).distinct(), "addresses")
    # One student of each address stands for it, so an address of many students costs one link each.
    hubs = addresses.where("address IS NOT NULL").groupBy("district_code", "address").agg(F.min("student_number").alias("hub"))
    links = addresses.join(hubs, ["district_code", "address"]).select(
        F.struct(*student).alias("a"), F.struct("district_code", F.col("hub").alias("student_number")).alias("b"))
    linked = connected_components(links).select("node.*", F.col("component.student_number").alias("household"))
    everyone = tables["student_demographic"].where("student_number IS NOT NULL").select(*student).union(addresses.select(*student)).distinct()
    members = written(everyone.join(linked, student, "left").select(*student, F.coalesce("household", "student_number").alias("household")), "households")
    sizes = members.groupBy(*household).agg(F.count("*").alias("students"))
    reached = hubs.withColumnRenamed("hub", "student_number").join(members, student).groupBy(*household).agg(F.count("*").alias("contacts"))
    return members.join(sizes.join(reached, household, "left"), household).select(
        *student, "household", "students", F.coalesce("contacts", F.lit(0)).alias("contacts"))
