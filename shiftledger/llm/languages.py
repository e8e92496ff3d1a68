"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1/-1 bits. For each bit, a naive Bayes classifier over hashed
character n-grams separates the positive languages from the negative ones. A text is assigned the
language whose codeword minimises the loss against the classifiers' margins, with each bit's loss
weighted by its classifier's accuracy on that language (Escalera, Pujol and Radeva, 2010).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.arrays import segment_sums
from shiftledger.llm.characters import CharClass, classify_characters
from shiftledger.llm.tasks import (
    drop_where,
    to_python_strings,
    sum_over_partitions,
    with_computed_columns,
)

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 20_000
MAX_LANGUAGES = 256
MIN_SCORE = 0.6

MAX_NGRAM_SIZE = 4
FEATURE_BITS = 17
# Probability mass spread uniformly over each class's n-gram distribution to cover unseen n-grams.
SMOOTHING = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model. `codewords` and `reliability` are (languages, bits); `weights` is (bits, features)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and probability of the lowest-loss language for each row of margins.

        All bit classifiers use the same features, and two codewords differ in about half their
        bits. The log odds between two languages are therefore twice the difference in mean loss,
        regardless of code length.
        """
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return losses.argmin(axis=1), 1 / odds.sum(axis=1)


def fit_language_model(
    examples: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring rows whose `lang` is null or `und`.

    Languages with more than `examples_per_language` rows are downsampled to about that many whole
    texts, using a hash of `doc_id` and `text`. Languages are weighted equally regardless of row count.
    """
    labelled = examples.filter(F.col("lang") != UNDETERMINED)
    lang_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    codewords = build_language_codewords(len(lang_counts))
    if len(lang_counts) < 2:
        return LanguageModel(
            tuple(lang_counts), codewords, np.zeros((0, 1 << FEATURE_BITS)), codewords
        )

    lang_index = (F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    sample_bucket = F.pmod(
        F.xxhash64("doc_id", "text"),
        F.get(F.lit(list(lang_counts.values())), lang_index),
    )
    sample = labelled.filter(sample_bucket < examples_per_language).select(
        lang_index.alias("language"), "text"
    )
    weights = _fit_bit_classifiers(sample, codewords)
    return LanguageModel(
        tuple(lang_counts),
        codewords,
        weights,
        _estimate_bit_reliability(sample, codewords, weights),
    )


def with_language(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, both based only on the text.

    A row is flagged `ambiguous` if competing codewords push the score below `min_score`. Ties are
    broken by language name. Texts without letters are labelled `und` with score 0, as are all texts
    if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> tuple:
        local_model = broadcast_model.value
        ngrams = _HashedNgrams(batch["text"])
        predictions = np.full(len(batch), UNDETERMINED, object)
        scores = np.zeros(len(batch))
        if local_model.languages:
            has_letter = ngrams.has_letter
            lang_indices, scores[has_letter] = local_model.decode(
                ngrams.margins(local_model.weights)[has_letter]
            )
            predictions[has_letter] = np.array(local_model.languages, object)[
                lang_indices
            ]
        return predictions, scores, (scores > 0) & (scores < min_score)

    return with_computed_columns(
        docs, predict, "lang_pred string, score double, ambiguous boolean"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop `und` and ambiguous rows, or just rows without letters if the model has no languages."""
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_unidentified = (F.col("lang_pred") == UNDETERMINED) | F.col("ambiguous")
    return drop_where(
        docs, lambda df: with_language(df, model, min_score), is_unidentified
    )


def build_language_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with well-separated rows and both signs in every column.

    Up to six languages use an exhaustive code. Beyond that, use 10 log2(num_languages) balanced
    splits, choosing the largest minimum Hamming distance among 200 seeded random codes.
    """
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(num_languages)
    balanced_splits = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2.0 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


class _HashedNgrams:
    """Hashed character n-grams of lowercased texts, with non-letters treated as spaces.

    `features` holds one array per n, with the n-grams starting at each letter or just before a word.
    """

    def __init__(self, texts: pa.Array):
        padding = " " * MAX_NGRAM_SIZE
        code_points, char_classes, bounds = classify_characters(
            [f" {text.lower()}{padding}" for text in to_python_strings(texts)]
        )
        in_word = char_classes <= CharClass.MARK
        code_points = code_points * in_word
        starts = np.flatnonzero(in_word[:-1] | in_word[1:])
        self.has_letter = segment_sums(char_classes < CharClass.MARK, bounds) > 0
        self.bounds = np.searchsorted(starts, bounds)
        self.features = []
        hashes = np.ones(len(starts), np.uint32)
        for offset in range(MAX_NGRAM_SIZE):
            hashes = (hashes ^ hashes >> 15) + code_points[offset:].take(starts)
            hashes *= 0x9E3779B1
            self.features.append((hashes >> 32 - FEATURE_BITS).astype(np.intp))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return (texts, bits) margins, normalised by sqrt(length) as overlapping n-grams are correlated."""
        sums = np.zeros((len(self.bounds) - 1, len(weights)))
        for bit, bit_weights in enumerate(weights):
            sums[:, bit] = segment_sums(
                sum(map(bit_weights.take, self.features)), self.bounds
            )
        return sums / (MAX_NGRAM_SIZE * np.sqrt(np.diff(self.bounds).clip(1)))[:, None]


def _fit_bit_classifiers(sample: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of the positive to the negative class per bit and feature."""

    def count_ngrams(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        ngrams = _HashedNgrams(batch["text"])
        row_offsets = np.repeat(
            batch["language"].to_numpy() << FEATURE_BITS, np.diff(ngrams.bounds)
        )
        for features in ngrams.features:
            np.add.at(counts.ravel(), row_offsets + features, 1.0)

    counts = sum_over_partitions(
        sample, count_ngrams, (len(codewords), 1 << FEATURE_BITS)
    )
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(1)

    def compute_likelihood(class_mask: np.ndarray) -> np.ndarray:
        return (class_mask / class_mask.sum(axis=0)).T @ frequencies + SMOOTHING / (
            1 << FEATURE_BITS
        )

    return np.log(
        compute_likelihood(codewords > 0) / compute_likelihood(codewords < 0)
    ).astype(np.float32)


def _estimate_bit_reliability(
    sample: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each bit classifier's accuracy per language, normalised to sum to 1 per language."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)

    def count_correct(correct_counts: np.ndarray, batch: pa.RecordBatch) -> None:
        lang_indices = batch["language"].to_numpy()
        margins = _HashedNgrams(batch["text"]).margins(broadcast_weights.value)
        np.add.at(correct_counts, lang_indices, margins * codewords[lang_indices] > 0)

    correct_counts = sum_over_partitions(sample, count_correct, codewords.shape) + 1
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
