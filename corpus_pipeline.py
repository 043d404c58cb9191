"""Transform raw documents into packed training sequences in five checkpointed stages.

Each stage takes a SparkSession, the previous stage's output documents, and the table directory.
All but the last preserve the input schema, including extra columns. Nulls in any column and
duplicate rows are allowed, texts are never truncated, and empty input produces empty output.
"""

import argparse
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, struct

from catalogrec.llm import settings
from catalogrec.llm.corpus import read_corpus_table
from catalogrec.llm.decontamination import drop_contaminated
from catalogrec.llm.language import filter_by_language, train_language_model
from catalogrec.llm.near_duplicates import drop_near_duplicates
from catalogrec.llm.packing import pack_best_fit
from catalogrec.llm.pseudonyms import pseudonymize
from catalogrec.llm.tokens import tokenize_into_pieces
from catalogrec.session import build_session
from catalogrec.sources.tables import table_path
from catalogrec.storage.restart import StageCheckpoints
from catalogrec.storage.scratch import working_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and drop texts where no language reaches a 50% share.

    Null and empty texts are dropped. A null ``lang`` only excludes the row from training.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep one row per cluster (lowest id).

    Null and empty texts never match and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in ``text`` and adjust ``n_chars`` to match. No rows are dropped."""
    nested = docs.select(struct("*").alias("row"), "text")
    length_delta = coalesce(length("text") - length("row.text"), lit(0))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", col("row.n_chars") + length_delta)
    pseudonymized = pseudonymize(nested, settings.get_pseudonym_key(spark))
    return pseudonymized.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack texts, returning each piece's sequence position, token ``ids`` and checksum.

    A null or empty text yields only the end-of-document token. Extra columns are dropped.
    """
    capacity = settings.SEQUENCE_TOKENS
    pieces = tokenize_into_pieces(
        docs, settings.get_tokenizer_path(), capacity, settings.END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_best_fit(pieces, capacity).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to a Parquet table in ``output``.

    A rerun skips completed stages whose inputs, pseudonym key and tokenizer are unchanged.
    By default the tables are stored in the shared directory until the application exits.
    """
    checkpoints = StageCheckpoints(spark, working_folder(spark, output))
    pseudonym_key = spark.conf.get(settings.PSEUDONYM_KEY_CONF, "")
    config_fingerprint = (
        sha256(pseudonym_key.encode()).hexdigest(),
        settings.get_tokenizer_path(),
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    input_paths = [table_path(sf_dir, name) for name in ("documents", "benchmark")]
    for name, stage in STAGES:
        docs = checkpoints.table(
            name, partial(stage, spark, docs, sf_dir), input_paths, config_fingerprint
        )
        input_paths = checkpoints.paths(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the table of each stage")
    args = parser.parse_args()
    pieces = run(build_session("corpus-pipeline"), args.tables, args.output)
    pieces.selectExpr(
        "count_if(offset = 0) AS sequences", "sum(length) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
