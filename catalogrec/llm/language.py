"""Language identification using a mixture model (after Lui, Lau and Baldwin, 2014).

Each word of a text comes from one language, with a likelihood given by its byte n-grams.
Expectation-maximisation (EM) estimates the text's language proportions, and a language is reported
only if it raises the likelihood by more than a penalty. A background component with a uniform
n-gram distribution accounts for words in unknown scripts.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from catalogrec.llm.arrays import (
    EncodedWords,
    split_batches,
    split_words,
    iter_text_slices,
)
from catalogrec.llm.corpus import valid_utf8_text, with_struct_fields
from catalogrec.schemas import DOUBLE, LONG, STRING, build_schema

UNDETERMINED = "und"
MAX_MODEL_LANGUAGES = 256
MAX_NGRAM_ORDER = 4
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
FIBONACCI_HASH_MULTIPLIER = 0x9E3779B1

# Fraction of each language's n-gram probability mass that is spread uniformly over all buckets.
SMOOTHING = 0.01
# Likelihood floor that limits how much a single word, such as a name, can penalise a language.
MIN_LIKELIHOOD = 1e-4
BYTES_PER_WORD = 5

NGRAM_COUNTS_SCHEMA = build_schema(lang=STRING, bucket=LONG, count=LONG)
PREDICTION_SCHEMA = build_schema(
    lang_pred=STRING,
    score=DOUBLE,
    languages=ArrayType(build_schema(lang=STRING, share=DOUBLE)),
)


class LanguageModel(NamedTuple):
    """Per-language log probability of each n-gram bucket, relative to the background."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


@dataclass(frozen=True)
class MixtureSettings:
    """Settings for fitting and selecting language mixtures.

    A text has at most ``max_languages``, each penalised by ``penalty`` times the log text length.
    """

    max_languages: int = 4
    penalty: float = 3.0
    steps: int = 8


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams of each full ``text``, grouped by ``lang``.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time. The
    model size depends only on the number of languages, which must not exceed
    ``MAX_MODEL_LANGUAGES``.
    """
    labelled = docs.where(col("lang").isNotNull()).select("lang", valid_utf8_text())
    if labelled.select("lang").distinct().count() > MAX_MODEL_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_MODEL_LANGUAGES} languages")
    partial_counts = labelled.mapInArrow(_count_ngrams, NGRAM_COUNTS_SCHEMA)
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), NUM_BUCKETS))
    lang_indices = pc.index_in(totals["lang"], languages).to_numpy()
    counts[lang_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    ratios = (1 - SMOOTHING) * NUM_BUCKETS * counts / counts.sum(
        axis=1, keepdims=True
    ) + SMOOTHING
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(ratios).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, settings: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Add the primary language ``lang_pred``, its share ``score``, and all detected ``languages``.

    Only ``text`` is read, and it is never truncated. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the model is empty. Ties are broken by language name.
    Duplicate rows get identical results, existing output columns are overwritten, and empty input
    gives empty output.
    """
    languages = model.languages
    log_ratios = docs.sparkSession.sparkContext.broadcast(model.log_ratios)
    arrow_type = to_arrow_type(PREDICTION_SCHEMA)

    @arrow_udf(PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = (texts[text_slice] for text_slice in iter_text_slices(texts))
        results = (
            _predict(chunk, languages, log_ratios.value, settings) for chunk in chunks
        )
        return pa.array(
            [prediction for chunk in results for prediction in chunk], arrow_type
        )

    return with_struct_fields(docs, predict(valid_utf8_text()))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Keep rows whose primary language is in ``languages`` with a share of at least ``min_share``.

    All model languages are allowed by default. Undetermined texts are dropped. An empty model can
    filter out only texts without letters.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.where(is_allowed & (col("score") >= min_share)).select("row.*")


class _WordLikelihoods(NamedTuple):
    """Per-component word likelihoods, word weights and per-text word counts for a batch."""

    likelihoods: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def of(self, text_mask: np.ndarray) -> Self:
        word_mask = np.repeat(text_mask, self.counts)
        likelihoods = self.likelihoods.compress(word_mask, axis=1)
        return _WordLikelihoods(
            likelihoods, self.weights[word_mask], self.counts[text_mask]
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.counts) - self.counts, axis=-1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(NUM_BUCKETS + 1))
    for batch in split_batches(batches):
        for language in pc.unique(batch["lang"]):
            words = _extract_normalized_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            buckets, lengths = _hash_ngrams(words.vocabulary)
            frequencies = np.repeat(
                np.bincount(words.codes, minlength=len(lengths)), lengths
            )
            for order_buckets in buckets:
                counts[language.as_py()] += np.bincount(
                    order_buckets, frequencies, NUM_BUCKETS + 1
                )
    for language, bucket_counts in counts.items():
        seen = np.flatnonzero(bucket_counts[:NUM_BUCKETS])
        columns = [
            pa.repeat(language, len(seen)),
            seen,
            bucket_counts[seen].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=NGRAM_COUNTS_SCHEMA.names)


def _extract_normalized_words(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase words, stripping non-letters and dropping empty words."""
    words = split_words(texts)
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(words.vocabulary, r"\P{L}+", "")
    )
    has_letters = pc.binary_length(normalized).to_numpy()[words.codes] > 0
    encoded = normalized.dictionary_encode()
    codes = encoded.indices.to_numpy()[words.codes[has_letters]]
    return EncodedWords(encoded.dictionary, codes, words.owners[has_letters])


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets by order and byte offset, and the padded word byte lengths.

    Padding-only unigrams and n-grams that cross a word boundary get the sentinel ``NUM_BUCKETS``.
    """
    padded = [b" %b " % word for word in vocabulary.cast(pa.binary()).to_pylist()]
    lengths = pc.binary_length(vocabulary).to_numpy() + 2
    byte_values = np.frombuffer(b"".join(padded) + b" " * MAX_NGRAM_ORDER, np.uint8)
    bytes_left = np.repeat(np.cumsum(lengths), lengths) - np.arange(lengths.sum())
    ngrams = np.zeros(len(bytes_left), np.uint32)
    buckets = np.empty((MAX_NGRAM_ORDER, len(bytes_left)), np.intp)
    for offset in range(MAX_NGRAM_ORDER):
        ngrams = ngrams << 8 | byte_values[offset : offset + len(bytes_left)]
        is_valid = (bytes_left > offset) & (ngrams != ord(" "))
        buckets[offset] = np.where(
            is_valid,
            ngrams * FIBONACCI_HASH_MULTIPLIER >> 32 - BUCKET_BITS,
            NUM_BUCKETS,
        )
    return buckets, lengths


def _compute_word_likelihoods(
    words: EncodedWords, log_ratios: np.ndarray
) -> _WordLikelihoods:
    """Compute each word's likelihood under each component, with the background component last.

    Every n-gram order covers the whole word, so scores are averaged across orders.
    """
    buckets, lengths = _hash_ngrams(words.vocabulary)
    scores = np.zeros((len(log_ratios) + 1, len(lengths)), np.float32)
    for lang_scores, lang_log_ratios in zip(scores, log_ratios):
        byte_scores = np.append(lang_log_ratios, np.float32(0))[buckets].mean(axis=0)
        lang_scores[:] = np.add.reduceat(byte_scores, np.cumsum(lengths) - lengths)
    likelihoods = np.exp(scores - scores.max(axis=0)) + MIN_LIKELIHOOD
    weights = ((lengths - 2) / BYTES_PER_WORD).astype(np.float32)
    counts = np.bincount(words.owners)
    return _WordLikelihoods(
        likelihoods.take(words.codes, 1), weights[words.codes], counts[counts > 0]
    )


def _predict(
    texts: pa.Array,
    languages: tuple[str, ...],
    log_ratios: np.ndarray,
    settings: MixtureSettings,
) -> list[tuple]:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    words = _extract_normalized_words(texts)
    if not len(words.codes) or not languages:
        return predictions
    full_shares, best_shares = _select_mixtures(
        _compute_word_likelihoods(words, log_ratios), settings
    )
    rankings = np.lexsort((-full_shares[:-1], -best_shares[:-1]), axis=0)
    text_indices = np.flatnonzero(np.bincount(words.owners))
    for text_index, ranking, shares in zip(
        text_indices, rankings.T, best_shares.round(4).T.tolist()
    ):
        detected = [(languages[i], shares[i]) for i in ranking if shares[i] > 0]
        predictions[text_index] = (languages[ranking[0]], shares[ranking[0]], detected)
    return predictions


def _select_mixtures(
    words: _WordLikelihoods, settings: MixtureSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the proportions of the full mixture and of the best subset by penalised likelihood.

    Components are added in descending order of their proportion in the full mixture. The full
    mixture's likelihood is an upper bound for any subset, so the search stops early for a text once
    the largest possible gain cannot offset the penalty for another language.
    """
    all_components = np.ones((len(words.likelihoods), len(words.counts)), bool)
    full_shares, upper_bound = _fit_mixtures(words, all_components, settings.steps)
    ranks = np.argsort(np.argsort(-full_shares, axis=0, stable=True), axis=0)
    penalty = settings.penalty * np.log1p(words.sum_by_text(words.weights))
    best_shares = np.zeros(all_components.shape)
    best_scores = np.full(len(penalty), -np.inf)
    for size in range(1, min(settings.max_languages, len(all_components)) + 1):
        active = upper_bound - size * penalty > best_scores
        if not active.any():
            break
        steps = settings.steps if size > 1 else 0
        shares, log_likelihood = _fit_mixtures(
            words.of(active), ranks[:, active] < size, steps
        )
        scores = log_likelihood - size * penalty[active]
        is_better = scores > best_scores[active]
        improved = np.flatnonzero(active)[is_better]
        best_shares[:, improved], best_scores[improved] = (
            shares[:, is_better],
            scores[is_better],
        )
    return full_shares, best_shares


def _fit_mixtures(
    words: _WordLikelihoods, component_mask: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised EM over all texts and return their mixture proportions and log likelihoods."""
    shares = (component_mask / component_mask.sum(axis=0)).astype(np.float32)
    joint = np.repeat(shares, words.counts, axis=1) * words.likelihoods
    for _ in range(steps):
        joint *= words.weights / joint.sum(axis=0)
        expected_counts = words.sum_by_text(joint)
        shares = expected_counts / expected_counts.sum(axis=0)
        np.multiply(
            np.repeat(shares, words.counts, axis=1), words.likelihoods, out=joint
        )
    return shares, words.sum_by_text(words.weights * np.log(joint.sum(axis=0)))
