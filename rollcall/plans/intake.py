"""Section sizes kept current while schedule lines arrive.

Lines come late, and deliveries repeat earlier ones, however far apart.  Each
micro-batch writes the lines that are new to a folder of its own number, and then the
sizes of the sections that they change, counted from all lines of those sections.  A batch
that runs again after a stop replaces its folders and looks at earlier batches only.
So what has arrived is kept as files, not in the memory of a stream.  Sizes only grow,
so the current ones are the largest written.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import strip
from rollcall.session import new_work_dir

SECTION = ["district_code", "master_timetable_id"]
LINE = [*SECTION, "line_id", "student_id", "extracted_at"]


def follow_schedule(spark: SparkSession, schedule: str, target: str, files_per_batch: int = 1000) -> None:
    """Take in all schedule lines that have arrived under ``schedule`` since the last call with this ``target``.

    ``target`` receives ``lines`` (what sizes are counted from, each line once per batch), ``sizes``,
    ``quarantine`` (lines with a null or blank section, each once) and ``progress``, from which the next call goes on.
    """
    def arriving() -> DataFrame:
        lines = spark.readStream.schema(spark.read.parquet(schedule).schema).option("maxFilesPerTrigger", files_per_batch).parquet(schedule)
        return lines.withColumn("_section", F.coalesce(strip("master_timetable_id"), F.lit("")))

    lines = arriving().where("_section != ''").withColumn("master_timetable_id", F.col("_section")).select(*LINE)

    def written_lines() -> DataFrame:
        return spark.read.schema(lines.schema.add("batch", "long")).parquet(f"{target}/lines")

    def take_in(arrived: DataFrame, batch: int) -> None:
        if batch:
            known = written_lines().where(F.col("batch") < batch).select(*[F.col(c).alias(f"_{c}") for c in LINE])
            arrived = arrived.join(known, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE]), "left_anti")
        arrived.write.mode("overwrite").parquet(f"{target}/lines/batch={batch}")
        changed = written_lines().where(F.col("batch") <= batch)
        if batch:
            changed = changed.join(changed.where(F.col("batch") == batch).select(*SECTION).distinct(), SECTION, "left_semi")
        changed.groupBy(*SECTION).agg(
            F.count_distinct("line_id").alias("lines"), F.count_distinct("student_id").alias("students"),
            F.max("extracted_at").alias("last_line_at")).write.mode("overwrite").parquet(f"{target}/sizes/batch={batch}")

    blank = arriving().where("_section = ''").drop("_section").dropDuplicates(["district_code", "line_id"])
    running = [
        lines.writeStream.foreachBatch(take_in)
        .option("checkpointLocation", f"{target}/progress/lines").trigger(availableNow=True).start(),
        blank.writeStream.outputMode("append").format("parquet").option("path", f"{target}/quarantine")
        .option("checkpointLocation", f"{target}/progress/quarantine").trigger(availableNow=True).start(),
    ]
    try:
        for query in running:
            query.awaitTermination()
    finally:
        for query in running:
            query.stop()


def section_sizes(spark: SparkSession, target: str) -> DataFrame:
    """The current size of every section that ``follow_schedule`` has written to ``target``."""
    written = spark.read.schema(
        "district_code string, master_timetable_id string, lines long, students long, last_line_at timestamp").parquet(f"{target}/sizes")
    return written.groupBy(*SECTION).agg(*[F.max(c).alias(c) for c in ("lines", "students", "last_line_at")])


def schedule_intake_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Lines, students and latest line of every section, after taking in the schedule as a stream."""
    target = target or new_work_dir(spark, "intake")
    # Streams accept a table that is a single file only when its path is a pattern.
    follow_schedule(spark, root + "/{student_schedule}.parquet", target)
    return section_sizes(spark, target)
