"""From raw documents to a shuffled, tokenized training mixture, with the operators of haulbook.llm.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder of the corpus tables. All but
the last return the columns of `documents`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from haulbook.llm.jaccard import drop_near_duplicates
from haulbook.llm.line_dedup import drop_boilerplate
from haulbook.llm.mixing import balance_sources
from haulbook.llm.pieces import encode_pieces, read_piece_model
from haulbook.llm.quality import grade_by_labels
from haulbook.llm.tables import read_documents
from haulbook.sources.workspace import new_folder, store, workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on `labels` rates as likely toxic or low quality.

    Null text is scored as empty text. Duplicate rows are kept or dropped together. If no document
    is labelled, all documents are kept.
    """
    return (
        grade_by_labels(spark, docs.select(COLUMNS), sf_dir)
        .filter("selected")
        .select(COLUMNS)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that contain only boilerplate.

    Recomputes `n_chars`. Documents with null or empty text, or without a source, are kept.
    """
    cleaned_df = drop_boilerplate(docs.select(COLUMNS), host_column="source")
    has_content = (col("n_dropped") == 0) | col("text").rlike(r"\S")
    with_length_df = cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
    return with_length_df.filter(has_content).select(COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Duplicate rows are
    kept once. Documents without words belong to no cluster and are kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to balance the sources, then shuffle. Copies keep their id.

    A null source is treated like any other source. Sources without any text are dropped.
    """
    return balance_sources(docs.select(COLUMNS)).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null and empty texts produce no tokens."""
    return encode_pieces(docs.select(COLUMNS), read_piece_model()).drop("text")


STAGES = [
    ("quality_filter", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("piece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet to the shared workspace.

    A stage's intermediate tables are deleted as soon as its output is written.
    Every stage ignores extra columns and returns no rows for empty input.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = new_folder(spark, name)
        with workspace(spark):
            docs = store(stage(spark, docs, sf_dir), stage_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line, or through spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    arguments = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    with workspace(spark):
        run(spark, arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
