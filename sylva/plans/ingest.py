"""Jobs over the raw survey CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.session import new_output_dir
from sylva.sources import survey_csv
from sylva.sources.tables import SURVEY_LINES, read_table


def survey_csv_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Type and name the delivered lines, quarantine bad ones, write the results.

    Re-running into the same ``output_dir`` takes only lines beyond those
    already finished, so a stop adds no duplicate rows and a grown file loses none.
    """
    out = output_dir or new_output_dir(spark, "survey_ingest")
    paths = survey_csv.ingest(spark, read_table(spark, tables_dir, SURVEY_LINES), out)
    # The declared schema keeps source_file a string whatever the file names look like.
    return spark.read.schema(survey_csv.TYPED_SCHEMA).parquet(*paths["typed"]).select(*survey_csv.TYPED_SCHEMA.fieldNames())


def survey_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line that cannot be typed, with its reason."""
    return survey_csv.rejected_lines(read_table(spark, tables_dir, SURVEY_LINES))


def survey_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrowest type of each of the 55 CSV positions over all values."""
    return survey_csv.infer_types(read_table(spark, tables_dir, SURVEY_LINES))


def ingest_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines read, skipped, good, rejected and repeated."""
    return survey_csv.file_summary(read_table(spark, tables_dir, SURVEY_LINES))
