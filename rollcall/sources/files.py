"""Delivered extract files: dialect detection, decoding and parsing, on Spark.

Some districts send raw delimited files instead of landing tables.  Their
bytes sit in the ``extract_files`` table, one row per delivered file.  The
files are turned into role tables in three Spark steps:

1. **Dialect** (SQL over the bytes): UTF-8 when the whole content is valid
   UTF-8, else Latin-1; a leading byte-order mark is dropped; the delimiter
   is whichever of comma, tab, semicolon and pipe occurs most in the first
   line (earlier in that list on a tie).
2. **Landing**: the decoded text of every file is written once as a text
   dataset partitioned by ``file_id`` under a fresh folder of the shared
   checkpoint root.
3. **Parsing** with Spark's CSV reader (quotes, doubled quotes, quoted line
   breaks, CR LF, blank lines), one read per delimiter and header width.
   The schema is exactly as wide as the header plus a corrupt-record column,
   so every record with another field count is flagged with its raw text,
   from which its exact field count is taken.  Longer records are dropped,
   shorter ones padded with nulls.  Values equal to a null token are null.

Record order comes from ``monotonically_increasing_id`` taken straight after
the scan: ``multiLine`` parsing never splits a file, so a file's records are
consecutive within one scan partition.  The parsed records are written once
as Parquet next to the landed text, so positions are fixed by one scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.text import strip
from rollcall.session import intermediate_dir

# Field values read as null (the default null tokens of the extracts' producers).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Candidate delimiters, in tie-breaking order.
DELIMITERS = (",", "\t", ";", "|")

_UTF8_BOM_HEX = "EFBBBF"


# Patterns; ~ stands for the file's delimiter.  Only a quote mark at the start of a field opens a quoted section.
_QUOTED = r'(?<![^~\n])"(?:[^"]++|"")*+"'
# Text up to a quoted section that goes on after its closing quote mark, such as "ab"c.
_BEFORE_UNEVEN = rf'\G((?:{_QUOTED}(?=[~\r\n]|\z)|[^"]++|(?<=[^~\n])")*+)"((?:[^"]++|"")*+)"([^~\r\n"]++)'
# Text up to a CR LF that lies outside quotes.
_BEFORE_CRLF = rf'\G((?:{_QUOTED}|[^"\r]++|"|\r(?!\n))*+)\r\n'
# The first record that is not an empty line, with its quoted line breaks.
_FIRST_RECORD = rf'^\n*(?:{_QUOTED}|[^"\n]++|")*+'


def _pattern(pattern: str, delimiter: Column) -> Column:
    return F.replace(F.lit(pattern), F.lit("~"), delimiter)


def _field_count(record: Column, delimiter: Column) -> Column:
    """Fields in a raw record: delimiters outside quoted sections, plus one."""
    unquoted = F.regexp_replace(record, _pattern(_QUOTED, delimiter), F.lit(""))
    return (F.length(unquoted) - F.length(F.replace(unquoted, delimiter, F.lit(""))) + 1).cast("int")


def _even(text: Column, delimiter: Column) -> Column:
    """Text in which every quoted section is a whole field and LF alone ends a record outside them.

    "ab"c becomes "abc", and quoted line breaks stay as written.  Every match starts where
    the last one ended, so the text is gone through once for each.
    """
    text = F.regexp_replace(text, _pattern(_BEFORE_UNEVEN, delimiter), F.lit('$1"$2$3"'))
    return F.regexp_replace(text, _pattern(_BEFORE_CRLF, delimiter), F.lit("$1\n"))


def _count(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def detect_dialects(files: DataFrame) -> DataFrame:
    """file_id, district_code, file_name, received_at, encoding, has_bom, delimiter, text.

    ``text`` is the decoded content without byte-order mark.
    """
    has_bom = F.coalesce(F.hex(F.substring("content", 1, 3)) == F.lit(_UTF8_BOM_HEX), F.lit(False))
    body = F.when(has_bom, F.expr("substring(content, 4)")).otherwise(F.col("content"))
    utf8 = F.expr("is_valid_utf8(cast(content as string))")
    encoding = F.when(utf8, F.lit("utf-8")).otherwise(F.lit("latin-1"))
    x = files.select(
        "file_id", "district_code", "file_name", "received_at", has_bom.alias("has_bom"), encoding.alias("encoding"),
        body.alias("_body"))
    x = x.withColumn("text", F.when(F.col("encoding") == "utf-8", F.decode("_body", "UTF-8"))
                     .otherwise(F.decode("_body", "ISO-8859-1"))).drop("_body")
    first_line = F.substring_index(F.substring_index("text", "\n", 1), "\r", 1)
    counts = [_count(first_line, d) for d in DELIMITERS]
    best = F.greatest(*counts)
    choice = None
    for d, c in zip(DELIMITERS, counts):
        choice = F.when(c == best, F.lit(d)) if choice is None else choice.when(c == best, F.lit(d))
    return x.withColumn("delimiter", choice)


@dataclass
class ParsedFiles:
    """Every delivered file parsed: dialects, records and header names.

    ``records`` holds one row per record (header included, as record_no 0)
    with ``file_id``, ``record_no``, ``n_fields``, ``n_header``, ``kept`` and
    the positional fields ``c1`` .. ``cN`` (N the widest header); fields of a
    kept record hold null tokens as null.
    """

    dialects: DataFrame
    records: DataFrame
    headers: DataFrame
    width: int


def _csv_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(1, width + 1)]
                        + [T.StructField("_bad", T.StringType())])


def parse_files(spark: SparkSession, files: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS) -> ParsedFiles:
    """Parse every file of ``files`` (the extract_files table or a filtered part of it); ``null_tokens`` are read as null."""
    stage = intermediate_dir(spark, "extracts")
    # Written once, so that no later step decodes or searches the texts again.
    delimiter = F.col("delimiter")
    texts = detect_dialects(files).withColumn("text", _even(F.col("text"), delimiter))
    texts.write.mode("errorifexists").parquet(f"{stage}/dialects")
    header = F.coalesce(F.regexp_substr("text", _pattern(_FIRST_RECORD, delimiter)), F.lit(""))
    texts = spark.read.schema(texts.schema).parquet(f"{stage}/dialects").withColumn("n_header", _field_count(header, delimiter))
    number = F.array_position(F.array(*map(F.lit, DELIMITERS)), F.col("delimiter"))
    texts.select("text", number.alias("delimiter"), "n_header", "file_id").write.partitionBy("delimiter", "n_header", "file_id").text(f"{stage}/texts")
    dialects = texts.drop("text")
    # The reader needs one delimiter and width for all files that it reads at once.
    groups = sorted((r.delimiter, r.n_header) for r in dialects.select("delimiter", "n_header").distinct().collect())
    width = max([w for _, w in groups], default=1)
    parts = []
    for delim, w in groups:
        raw = (spark.read.schema(_csv_schema(w))
               .option("sep", delim).option("quote", '"').option("escape", '"').option("lineSep", "\n")
               .option("multiLine", "true").option("header", "false").option("mode", "PERMISSIVE")
               .option("columnNameOfCorruptRecord", "_bad").option("ignoreLeadingWhiteSpace", "false")
               .option("ignoreTrailingWhiteSpace", "false").option("maxCharsPerColumn", "-1")
               .csv(f"{stage}/texts/delimiter={DELIMITERS.index(delim) + 1}/n_header={w}"))
        raw = raw.select(
            F.regexp_extract(F.col("_metadata.file_path"), r"file_id=(-?[0-9]+)", 1).cast("long").alias("file_id"),
            F.monotonically_increasing_id().alias("_pos"),
            *[F.col(f"c{i}") for i in range(1, w + 1)],
            *[F.lit(None).cast("string").alias(f"c{i}") for i in range(w + 1, width + 1)],
            F.when(F.col("_bad").isNull(), F.lit(w)).otherwise(_field_count(F.col("_bad"), F.lit(delim)))
            .cast("int").alias("n_fields"),
            F.lit(w).alias("n_header"),
        )
        parts.append(raw)
    # Without any file there are no records.
    scanned = parts[0] if parts else spark.createDataFrame(
        [], "file_id long, _pos long, c1 string, n_fields int, n_header int")
    for p in parts[1:]:
        scanned = scanned.unionByName(p)
    # Written once: the record positions are fixed by this single scan, the
    # corrupt-record column is read together with the fields, and later
    # queries start from the written table instead of re-parsing.
    scanned.write.mode("errorifexists").parquet(f"{stage}/records")
    records = spark.read.parquet(f"{stage}/records")
    starts = records.groupBy("file_id").agg(F.min("_pos").alias("_start"))
    records = records.join(starts, "file_id")
    records = records.withColumn("record_no", (F.col("_pos") - F.col("_start")).cast("long")).drop("_pos", "_start")
    header = records.where(F.col("record_no") == 0)
    headers = header.select(
        "file_id", F.posexplode(F.array(*[F.col(f"c{i}") for i in range(1, width + 1)])).alias("_p", "raw_name"),
        "n_header",
    ).where(F.col("_p") < F.col("n_header")).select(
        "file_id", (F.col("_p") + 1).cast("int").alias("column_no"),
        F.coalesce(F.col("raw_name"), F.lit("")).alias("raw_name"))
    headers = headers.withColumn("name", F.lower(strip("raw_name")))
    kept = (F.col("record_no") > 0) & (F.col("n_fields") <= F.col("n_header"))
    values = [F.when(F.col(f"c{i}").isin(*null_tokens), F.lit(None).cast("string")).otherwise(F.col(f"c{i}"))
              .alias(f"c{i}") for i in range(1, width + 1)]
    records = records.select("file_id", "record_no", "n_fields", "n_header", kept.alias("kept"), *values)
    return ParsedFiles(dialects=dialects, records=records, headers=headers, width=width)


def delimited_values(parsed: ParsedFiles) -> DataFrame:
    """file_id, record_no, column_no, column_name, value: one row per kept record and column."""
    r = parsed.records.where(F.col("kept"))
    long = r.select(
        "file_id", "record_no", "n_header",
        F.posexplode(F.array(*[F.col(f"c{i}") for i in range(1, parsed.width + 1)])).alias("_p", "value"),
    ).where(F.col("_p") < F.col("n_header"))
    long = long.select("file_id", "record_no", (F.col("_p") + 1).cast("int").alias("column_no"), "value")
    names = parsed.headers.select("file_id", "column_no", F.col("name").alias("column_name"))
    out = long.join(names, ["file_id", "column_no"], "left")
    return out.select("file_id", "record_no", "column_no", "column_name", "value")


def bad_records(parsed: ParsedFiles) -> DataFrame:
    """file_id, record_no, n_fields, n_header, action: records with another field count than the header."""
    r = parsed.records.where((F.col("record_no") > 0) & (F.col("n_fields") != F.col("n_header")))
    action = F.when(F.col("n_fields") > F.col("n_header"), F.lit("dropped")).otherwise(F.lit("padded"))
    return r.select("file_id", "record_no", F.col("n_fields").cast("int"), F.col("n_header").cast("int"),
                    action.alias("action"))


def role_table(parsed: ParsedFiles, file_id: int, header_names: list[str], district_code: str) -> DataFrame:
    """The kept records of one file as a role table.

    Columns are the normalized header names with spaces read as underscores
    (a repeated name keeps its first column), ``line_id`` is the record
    number and ``district_code`` is the delivering district.
    """
    r = parsed.records.where((F.col("file_id") == F.lit(file_id)) & F.col("kept"))
    cols, seen = [], set()
    for i, name in enumerate(header_names, start=1):
        key = name.replace(" ", "_")
        if not key or key in seen or key in ("line_id", "district_code"):
            continue
        seen.add(key)
        cols.append(F.col(f"c{i}").alias(key))
    return r.select(F.col("record_no").alias("line_id"), F.lit(district_code).alias("district_code"), *cols)


def _all_files(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.sources.landing import read_table

    return read_table(spark, root, "extract_files")


def scan_detect_dialect(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered file's encoding, delimiter and byte-order mark."""
    d = detect_dialects(_all_files(spark, root))
    return d.select("file_id", "encoding", "delimiter", "has_bom")


def scan_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Every kept record of every delivered file, one row per record and column."""
    return delimited_values(parse_files(spark, _all_files(spark, root)))


def scan_skip_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Records whose field count differs from the header's, and whether each is dropped or padded."""
    return bad_records(parse_files(spark, _all_files(spark, root)))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered file's header names as written and normalized."""
    return parse_files(spark, _all_files(spark, root)).headers.select("file_id", "column_no", "raw_name", "name")
