"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last return only the `documents`
columns. Inputs may contain nulls in any column, duplicate rows and texts of any length; each stage
documents how it handles them. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import tables
from spendlake.llm.decontamination import drop_contaminated
from spendlake.llm.language_id import fit_language_identifier, identify_languages
from spendlake.llm.line_dedup import remove_boilerplate
from spendlake.llm.near_dedup import drop_near_duplicates
from spendlake.llm.packing import pack_pieces, tokenize_into_pieces
from spendlake.session import build_session
from spendlake.sources.files import TemporaryFolder
from spendlake.sources.scratch import application_folder, write_and_read

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop the documents it rejects.

    Null texts and texts without letters are dropped. Unlabeled rows are classified like any other;
    if no row is labeled, all texts containing a letter are kept. Duplicate rows are either all kept
    or all dropped.
    """
    classified_df = identify_languages(
        docs.select(*COLUMNS), fit_language_identifier(docs)
    )
    return classified_df.filter("NOT rejected").select(*COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources and recompute `n_chars` for modified rows.

    No rows are dropped, and null texts stay null. Rows without a source count as a single source. A
    document that would lose every line is treated as a mirror and left unchanged for the next stage
    to deduplicate.
    """
    cleaned_df = remove_boilerplate(docs.select(*COLUMNS), spare_mirrors=True)
    n_chars = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id (nulls last) in each cluster.

    Identical rows count as duplicates, as do all null, empty and blank texts.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Each row is checked by its own text, regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(docs.select(*COLUMNS), tables.benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token `ids` and position in a 1,024-token sequence.

    Every row is packed. A null or empty text produces only the end-of-document token.
    """
    return pack_pieces(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared folder."""
    docs = tables.documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = TemporaryFolder(application_folder(spark), name)
        docs = write_and_read(stage(spark, docs, sf_dir), (folder / "rows").path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline from the command line or from spark-submit."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed token pieces."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables `documents` and `benchmark`"
    )
    parser.add_argument("output", help="a new folder for the pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
