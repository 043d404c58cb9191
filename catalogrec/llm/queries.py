"""Queries that run each corpus operator on a full input table read from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    when,
)

from catalogrec.llm import quality_ranker, settings, warc
from catalogrec.llm.corpus import in_fold, read_corpus_table, extract_words
from catalogrec.llm.decontamination import find_contamination
from catalogrec.llm.language import identify_languages, train_language_model
from catalogrec.llm.near_duplicates import find_near_duplicate_groups
from catalogrec.llm.packing import pack_best_fit
from catalogrec.llm.pseudonyms import pseudonymize
from catalogrec.llm.quality_rules import BASE_RULES, apply_rules
from catalogrec.llm.sketches import NearDuplicateSettings
from catalogrec.llm.substrings import remove_repeated_passages
from catalogrec.llm.tokens import tokenize_into_pieces
from catalogrec.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from catalogrec.operators.joins import lookup_join
from catalogrec.schemas import STRING, build_schema
from catalogrec.sources.tables import create_local_df
from catalogrec.storage.scratch import materialize, working_folder

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return their positions and checksums."""
    docs = read_corpus_table(spark, folder, "documents")
    capacity = settings.SEQUENCE_TOKENS
    tokenizer_path = settings.get_tokenizer_path(tokenizers)
    chunks = tokenize_into_pieces(
        docs, tokenizer_path, capacity, settings.END_OF_DOCUMENT
    )
    return pack_best_fit(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main quality metrics and failed rules for each document."""
    base_rules = lit([rule.name for rule in BASE_RULES])
    return apply_rules(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components linked by Jaccard similarity of at least 85%."""
    docs = read_corpus_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(docs, NearDuplicateSettings(percent=85))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms."""
    docs = read_corpus_table(spark, folder, "documents")
    return pseudonymize(docs, settings.get_pseudonym_key(spark)).select(
        "doc_id", "text", size("replaced").alias("n_replaced"), "replaced"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the match."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's payload metadata."""
    output = working_folder(spark, output)
    index = warc.write_archives(read_corpus_table(spark, folder, "pages"), output)
    records = warc.read_records(index, output).withColumn(
        "size", length("payload").cast("long")
    )
    records = materialize(records.drop("url", "payload"))
    responses = records.filter(col("record_type") == warc.RESPONSE).selectExpr(
        "record_id AS source", "size AS payload_bytes", "page_id AS source_page"
    )
    keyed_records = records.withColumn(
        "source", coalesce("refers_to_record", "record_id")
    )
    return lookup_join(keyed_records, responses.distinct(), "source", "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == warc.REVISIT, col("source_page")).alias("refers_to"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels.

    The fraction of the corpus rejected by ``kept`` matches that of negative training labels.
    """
    held_out = in_fold(0, 5)
    docs = read_corpus_table(spark, folder, "documents")
    features_df = materialize(
        quality_ranker.add_text_features(docs).select("doc_id", "features")
    )
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out)
    labels = labels.select("doc_id", col("quality").alias("label"))
    ranker = quality_ranker.train_ranker(
        features_df, quality_ranker.preferences_from_labels(labels)
    )
    ranker = quality_ranker.calibrate(ranker, features_df, labels)
    negative_fraction = (
        labels.agg(avg((col("label") != 1).cast("int"))).first()[0] or 0.0
    )
    return quality_ranker.score_documents(
        features_df, ranker, negative_fraction
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
        "strength",
        "kept",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``URL_RULES`` and return whether each page is allowed or blocked."""
    rules = create_local_df(
        spark, URL_RULES, build_schema(host=STRING, path=STRING, verdict=STRING)
    )
    results = apply_url_rules(read_corpus_table(spark, folder, "pages"), rules)
    return results.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by duplicate 35-grams and hash the remaining words."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents"), window=35
    )
    digest = sha2(concat_ws(" ", extract_words("text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
