"""Document quality filtering: two hard filters, then gradient-boosted trees over document statistics."""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm import corpus
from dockpulse.llm.batches import Words, chunk_batches, text_bytes
from dockpulse.llm.boosting import Forest, fit_forest
from dockpulse.session import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Characters to count, keyed by output column name.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".?",
    "n_exclamations": "!",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_top_word",
    "n_capitals",
    "n_digits",
    "n_stops",
    "n_exclamations",
)
# Model features as (numerator statistic, denominator statistic, monotonic constraint on the score).
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("n_digits", "word_chars", 0),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_top_word", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
)


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each document's ``STATISTICS``, quality ``score``, and ``base_failed`` and ``kept`` flags.

    A document fails the hard filters if it has fewer than 20 words (including null or empty text) or over 30% of its
    words are in repeated n-grams. Other documents are kept if the model trained on ``labels`` (``doc_id``,
    ``quality``) scores them at or above ``threshold``. Without usable labels, every score is 0.5. Text is read once
    and is not shuffled.
    """
    statistics = materialize(document_statistics(documents))
    scored_df = score_quality(
        statistics, train_quality(statistics, labels, max_training_rows)
    )
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    return scored_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= threshold),
        }
    )


def document_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` columns for each row. All statistics are 0 for null or empty text.

    Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by 8-grams that occur more than once in the text, including the first occurrence.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))
    return corpus.select_texts(documents).mapInArrow(_compute_batch_statistics, schema)


def train_quality(
    statistics: DataFrame, labels: DataFrame, max_training_rows: int = 30_000
) -> Forest:
    """Fit gradient-boosted trees on at most ``max_training_rows`` labelled rows, sampled by a hash of their ids.

    Labels with a null id or a quality other than 0 or 1 are ignored. Conflicting labels resolve to the lower value.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sample_df = corpus.bounded_sample(
        statistics.join(valid_labels, "doc_id"), max_training_rows, "quality"
    )
    table = sample_df.select(_feature_vector(), "quality").toArrow()
    monotonic_constraints = np.array([constraint for _, _, constraint in FEATURES])
    return fit_forest(
        _to_feature_matrix(table["features"]),
        table["quality"].to_numpy(),
        monotonic_constraints,
    )


def score_quality(statistics: DataFrame, forest: Forest) -> DataFrame:
    """Add ``score``, the probability of good quality, to the result of ``document_statistics``."""
    df = statistics.select("doc_id", *STATISTICS)
    return df.select("*", _feature_vector()).mapInArrow(
        partial(_score_batches, forest), f"{df.schema.toDDL()}, score double"
    )


def _feature_vector() -> Column:
    ratios = (
        F.col(numerator) / (F.greatest(denominator, F.lit(1)) if denominator else 1)
        for numerator, denominator, _ in FEATURES
    )
    return F.array(*ratios).alias("features")


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, len(FEATURES))


def _score_batches(
    forest: Forest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = forest.probabilities(_to_feature_matrix(batch["features"]))
        yield batch.drop_columns("features").append_column("score", pa.array(scores))


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        counts = (
            _word_counts(batch["text"])
            | _line_counts(batch["text"])
            | _character_counts(batch["text"])
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"]} | {name: counts[name] for name in STATISTICS}
        )


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    text_indices, frequencies = _distinct_per_text(words.owner, words.ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_indices, frequencies)
    repeated_windows, _ = words.repeated_windows(REPEAT_WINDOW)
    return {
        "n_words": words.counts,
        "word_chars": words.per_text(pc.utf8_length(words.strings).to_numpy()),
        "n_repeat_words": words.per_text(
            words.covered(repeated_windows, REPEAT_WINDOW)
        ),
        "n_distinct_words": np.bincount(text_indices, minlength=len(texts)),
        "n_top_word": top_word_counts,
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())), 0
    )
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    deduped_text_indices, _ = _distinct_per_text(
        text_indices,
        lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy(),
    )
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - np.bincount(deduped_text_indices, minlength=len(texts)),
    }


def _distinct_per_text(
    text_indices: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text index, id) pair."""
    pairs, counts = np.unique(text_indices << 32 | ids, return_counts=True)
    return pairs >> 32, counts


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    content, offsets = text_bytes(texts)
    num_classes = len(CHARACTER_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    bin_indices = (
        np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
        + byte_to_class[content]
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return dict(zip(CHARACTER_CLASSES, counts.T[1:]))
