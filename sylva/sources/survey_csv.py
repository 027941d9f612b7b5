"""Ingest of the raw, headerless survey CSV.

Delivered lines arrive as rows ``(line_id, source_file, line_no, line)``. A line
is read after removing one trailing carriage return; empty, blank-only and
header lines are skipped. A good line has exactly 55 comma-separated tokens,
each (trimmed of spaces and tabs) an optional minus sign and ASCII digits that
fit a 32-bit integer; every other line is quarantined with a reason. Lines
delivered again (same file, line number and text) are kept once, with the
lowest line_id.

All checks are column expressions. The fast path checks a whole line with one
regular expression; only rejected lines pay for locating the first bad token.
Type inference explodes tokens with their position and folds them into one
small aggregate per position.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.schema import LABEL, SURVEY_COLUMNS

N_FIELDS = len(SURVEY_COLUMNS)
_TOKEN = r"[ \t]*-?[0-9]+[ \t]*"
_GOOD_LINE = rf"\A({_TOKEN},){{{N_FIELDS - 1}}}{_TOKEN}\z"
_BLANK = r"\A[ \t]*\z"
_INT_TOKEN = r"\A-?[0-9]+\z"
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

#: The commit log; declared, so that a first commit cut short reads as empty.
FINISHED_SCHEMA = "source_file string, batch string, last_line int"
LINE_SCHEMA = "line_id bigint, source_file string, line_no int, line string"
TYPED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.DoubleType() if c == LABEL else T.IntegerType()) for c in SURVEY_COLUMNS]
)


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _trim(token: Column) -> Column:
    return F.trim(token, F.lit(" \t"))


def _field_count(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, ",", "")) + 1


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_text`` (line without its trailing CR), ``_n_fields`` and ``_kind`` (skip / good / reject).

    Filters on ``_kind`` are pushed into the scan with every derived column
    inlined, so each test here reads the line text directly and a line is
    split into tokens at most once: the field count comes from counting commas,
    the header test compares the normalised line with the header, and the
    32-bit range test runs only on lines the pattern already accepted.
    """
    text = _strip_cr(F.col("line"))
    n_fields = _field_count(text)
    normalised = F.lower(_trim(F.regexp_replace(text, "[ \t]*,[ \t]*", ",")))
    header = ",".join(c.lower() for c in SURVEY_COLUMNS)
    in_range = F.forall(F.split(text, ",", -1), lambda t: _trim(t).try_cast("int").isNotNull())
    kind = (
        F.when(text.rlike(_BLANK), "skip")
        .when(normalised == header, "skip")
        .when(text.rlike(_GOOD_LINE) & in_range, "good")
        .otherwise("reject")
    )
    return lines.withColumn("_text", text).withColumn("_n_fields", n_fields).withColumn("_kind", kind)


def _typed_columns() -> list[Column]:
    cols = []
    for i, name in enumerate(SURVEY_COLUMNS):
        v = _trim(F.element_at("_tokens", i + 1)).cast("int")
        cols.append(v.cast("double").alias(name) if name == LABEL else v.alias(name))
    return cols


def good_lines(lines: DataFrame) -> DataFrame:
    """Typed, named rows of the good lines, each delivered line kept once (lowest line_id).

    Repeats are folded by a grouped aggregation on the raw text, which combines
    on the map side, before any parsing into 55 columns.
    """
    classified = classify_lines(lines).where(F.col("_kind") == "good")
    kept = classified.groupBy("source_file", "line_no", "line").agg(F.min("line_id").alias("line_id"))
    return kept.withColumn("_tokens", F.split(_strip_cr(F.col("line")), ",", -1)).select(
        "line_id", "source_file", "line_no", *_typed_columns()
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every delivered line that cannot be typed, with the reason and first bad position."""
    bad = F.transform(
        "_tokens",
        lambda t: ~(_trim(t).rlike(_INT_TOKEN) & _trim(t).try_cast("int").isNotNull()),
    )
    rejects = classify_lines(lines).where(F.col("_kind") == "reject").withColumn("_tokens", F.split("_text", ",", -1))
    wrong_count = F.col("_n_fields") != N_FIELDS
    return rejects.select(
        "line_id",
        "source_file",
        "line_no",
        F.when(wrong_count, "field_count").otherwise("bad_token").alias("reason"),
        F.col("_n_fields").cast("int").alias("n_fields"),
        F.when(wrong_count, F.lit(None)).otherwise(F.array_position(bad, True)).cast("int").alias("first_bad_position"),
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines read, skipped, good, rejected and repeated, and the last line number."""
    classified = classify_lines(lines)
    # Each group of equal good deliveries keeps one line; the rest are repeats.
    # Counting groups combines on the map side, however often a line was re-sent.
    deliveries = classified.where(F.col("_kind") == "good").groupBy("source_file", "line_no", "line").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    repeats = deliveries.groupBy("source_file").agg(F.sum(F.col("_copies") - 1).alias("n_repeated"))
    counts = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((F.col("_kind") == "skip").cast("long")).alias("n_skipped"),
        F.sum((F.col("_kind") == "good").cast("long")).alias("n_good"),
        F.sum((F.col("_kind") == "reject").cast("long")).alias("n_rejected"),
        F.max("line_no").alias("max_line_no"),
    )
    return counts.join(repeats, "source_file", "left").select(
        "source_file",
        F.col("n_lines").cast("bigint"),
        F.col("n_skipped").cast("bigint"),
        F.col("n_good").cast("bigint"),
        F.col("n_rejected").cast("bigint"),
        F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
        F.col("max_line_no").cast("int"),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Narrowest type (int, bigint, double, string) of each of the 55 positions.

    Considered lines have exactly 55 tokens and are not headers; empty tokens
    are ignored and a position without any value is 'string'.
    """
    spark = lines.sparkSession
    classified = classify_lines(lines).where((F.col("_n_fields") == N_FIELDS) & (F.col("_kind") != "skip"))
    tokens = classified.select(F.posexplode(F.split("_text", ",", -1)).alias("_pos", "_tok")).select(
        (F.col("_pos") + 1).alias("position"), _trim(F.col("_tok")).alias("t")
    ).where(F.col("t") != "")
    as_long = F.col("t").try_cast("bigint")
    level = (
        F.when(F.col("t").rlike(_SIGNED_DIGITS) & as_long.between(-(2**31), 2**31 - 1), 0)
        .when(F.col("t").rlike(_SIGNED_DIGITS) & as_long.isNotNull(), 1)
        .when(F.col("t").rlike(_DECIMAL), 2)
        .otherwise(3)
    )
    widest = tokens.groupBy("position").agg(F.max(level).alias("_level"))
    names = spark.createDataFrame([(i + 1, n) for i, n in enumerate(SURVEY_COLUMNS)], "position int, column_name string")
    type_name = F.element_at(F.array(*[F.lit(t) for t in ("int", "bigint", "double", "string")]), F.col("_level") + 1)
    return names.join(widest, "position", "left").select(
        "position", "column_name", F.coalesce(type_name, F.lit("string")).alias("inferred_type")
    )


def ingest(spark: SparkSession, lines: DataFrame, output_dir: str) -> dict[str, list[str]]:
    """Run the ingest into ``output_dir``, safely re-runnable after a stop.

    Each run writes one batch: the typed rows, the quarantine and the file
    summary of the lines not yet finished, each in its own new folder
    (``typed/batch=<id>`` and so on). Only then are the batch's files appended
    to ``finished_files`` with their last line number, which is the commit: readers
    take committed batches only, so a batch cut short by a stop is ignored (never
    deleted) and its lines are ingested again by the next run, without duplicate
    rows. Lines added to a file later are those beyond its last finished one; a
    finished line number, or a line without a number in a finished file, isn't
    read again. Returns the committed folders of each output.
    """
    finished_path = os.path.join(output_dir, "finished_files")
    batch = uuid.uuid4().hex
    todo = lines
    if _exists(spark, finished_path):
        log = spark.read.schema(FINISHED_SCHEMA).parquet(finished_path)
        done = log.groupBy(F.col("source_file").alias("finished")).agg(F.max("last_line").alias("last_line"))
        known = F.col("source_file").eqNullSafe(F.col("finished")) & F.coalesce(F.col("line_no") <= F.col("last_line"), F.lit(True))
        todo = lines.join(done, known, "left_anti")
    folders = {kind: os.path.join(output_dir, kind, f"batch={batch}") for kind in ("typed", "rejects", "file_summary")}
    good_lines(todo).write.mode("errorifexists").parquet(folders["typed"])
    rejected_lines(todo).write.mode("errorifexists").parquet(folders["rejects"])
    summary = spark.read.parquet(_write(file_summary(todo), folders["file_summary"]))
    summary.select("source_file", F.lit(batch).alias("batch"), F.col("max_line_no").alias("last_line")).write.mode("append").parquet(finished_path)
    return committed(spark, output_dir)


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def committed(spark: SparkSession, output_dir: str) -> dict[str, list[str]]:
    """Folders of the committed batches of each ingest output."""
    finished_path = os.path.join(output_dir, "finished_files")
    batches = sorted({r["batch"] for r in spark.read.schema(FINISHED_SCHEMA).parquet(finished_path).select("batch").distinct().collect()})
    return {kind: [os.path.join(output_dir, kind, f"batch={b}") for b in batches] for kind in ("typed", "rejects", "file_summary")}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


CORRUPT = "_corrupt_record"


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless survey CSV files with the declared 55-integer schema, in one pass.

    No schema inference runs. Blanks around values are ignored; a line that
    does not fit the schema keeps its text in ``_corrupt_record`` and nulls
    elsewhere (Spark's PERMISSIVE mode), so nothing is dropped silently.
    Columns are named by position; Cover_Type is cast to double.
    """
    schema = T.StructType([T.StructField(c, T.IntegerType()) for c in SURVEY_COLUMNS] + [T.StructField(CORRUPT, T.StringType())])
    df = (
        spark.read.schema(schema)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )
    return df.withColumn(LABEL, F.col(LABEL).cast("double"))


def infer_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless survey CSV files letting Spark infer each column's type (an extra pass)."""
    df = spark.read.option("header", False).option("inferSchema", True).csv(path)
    df = df.select([c for c in df.columns if c.startswith("_c")])  # not the folder's partition column
    names = SURVEY_COLUMNS + [f"_extra_{i}" for i in range(len(df.columns) - len(SURVEY_COLUMNS))]
    return df.toDF(*names[: len(df.columns)])


def csv_scan_report(scanned: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Per file: records read, fully typed, malformed (kept aside), with an empty field, and labelled.

    Every column is referenced, so the CSV parser converts every field and
    detects every malformed record (with fewer columns, Spark parses only those).
    """
    bad = F.col(CORRUPT).isNotNull()
    complete = F.lit(True)
    for c in SURVEY_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return scanned.groupBy(file_column).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.when(~bad & complete, 1).otherwise(0)).cast("bigint").alias("n_typed"),
        F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("n_malformed"),
        F.sum(F.when(~bad & ~complete, 1).otherwise(0)).cast("bigint").alias("n_incomplete"),
        F.count(F.when(~bad, F.col(LABEL))).cast("bigint").alias("n_labelled"),
    )


def schema_report(df: DataFrame) -> DataFrame:
    """Position, name and Spark type of each column of a scanned table."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, spark_type string")
