"""Ingest delivery CSV files as they land, loading valid lines and quarantining invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    nullif,
    replace,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from haulbook.functions.lines import to_base_units, sum_if
from haulbook.operators.rules import all_validation_errors
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.csv_files import (
    WHOLE_LINE_OPTIONS,
    WHOLE_LINE_SCHEMA,
    typed_fields,
)
from haulbook.sources.folders import folder_label
from haulbook.sources.line_archive import restore_files
from haulbook.sources.tables import read_table
from haulbook.sources.workspace import cached, new_folder
from haulbook.streaming.feed import batch_limit
from haulbook.streaming.sinks import BatchTable, StreamJob


def _csv_reader(spark: SparkSession, *partition_columns: str) -> DataStreamReader:
    schema = ", ".join(
        [WHOLE_LINE_SCHEMA, *(f"{name} string" for name in partition_columns)]
    )
    return spark.readStream.schema(schema).options(
        **WHOLE_LINE_OPTIONS, **batch_limit(spark)
    )


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the CSV files in a landing directory, with their source `file_name`."""
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return (
        _csv_reader(spark)
        .csv(folder)
        .select(file_name.alias("file_name"), typed_fields())
    )


def read_restored_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream CSV lines written by `restore_files`, where `file_name` is the partition label."""
    return (
        _csv_reader(spark, "part", "file_name")
        .csv(folder)
        .select("file_name", typed_fields())
    )


def ingest_files(
    lines: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Append valid lines to `accepted` and invalid lines, with their `reasons`, to `quarantine`.

    Both tables are stored under `folder`. The job's result reports their counts per file.
    """
    spark = lines.sparkSession
    validated_df = lines.withColumn(
        "reasons", nullif(all_validation_errors(settings), lit(""))
    )
    accepted = BatchTable(spark, f"{folder}/accepted", lines.schema)
    quarantine = BatchTable(spark, f"{folder}/quarantine", validated_df.schema)
    is_valid = isnull("reasons")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            accepted.append(batch_df.filter(is_valid).drop("reasons"), batch_id)
            quarantine.append(batch_df.filter(~is_valid), batch_id)

    def count_per_file() -> DataFrame:
        ingested_df = accepted.read().unionByName(
            quarantine.read(), allowMissingColumns=True
        )
        return ingested_df.groupBy("file_name").agg(
            count_if(is_valid).alias("accepted_rows"),
            count_if(~is_valid).alias("quarantined_rows"),
            sum_if(is_valid, to_base_units(settings)).alias("accepted_units"),
        )

    return StreamJob(
        spark,
        folder,
        validated_df.writeStream.foreachBatch(process_batch),
        count_per_file,
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the depot files, restarting the stream halfway, and return line counts per file."""
    archive_df = read_table(spark, data_dir, "delivery_csv")
    landing_dir = new_folder(spark, "depot-files")
    job_dir = new_folder(spark, "stream")
    in_first_half = xxhash64("file_name") < 0
    for split_df in (
        archive_df.filter(in_first_half),
        archive_df.filter(~in_first_half),
    ):
        restore_files(split_df, landing_dir)
        job = ingest_files(read_restored_files(spark, landing_dir), job_dir, settings)
        job.catch_up()
    file_names_df = archive_df.select("file_name").distinct()
    file_labels_df = file_names_df.withColumn("label", folder_label(col("file_name")))
    counts_df = job.result().withColumnRenamed("file_name", "label")
    return file_labels_df.join(counts_df, "label").drop("label")
