"""Toxicity classification with positive-unlabelled learning, which needs toxic examples but no labelled clean ones.

Features are *stems*: prefixes of lowercased words, with a flag for whether the word ends there. Inflected forms and
compounds share stems. A stem's feature value grows logarithmically with its density in the text.

Long texts are split into overlapping *windows* that cover the whole text, and take the maximum window score. This
limits dilution of a toxic passage to one window and keeps benign occurrences of a stem from accumulating with length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm import corpus
from dockpulse.llm.batches import (
    chunk_batches,
    mix64,
    pad_texts,
    run_starts,
    text_bytes,
    chunk_texts,
)
from dockpulse.llm.boosting import sigmoid
from dockpulse.llm.positive_unlabelled import SparseExamples, fit_weights
from dockpulse.session import materialize

THRESHOLD = 0.7
STEM_BYTES = range(3, 13)
# Density is measured in occurrences per DENSITY_WORDS words. PADDING_WORDS is added to each window's length as
# smoothing, so that a single word cannot dominate the score of a short text.
DENSITY_WORDS, PADDING_WORDS = 300, 50
# Windows overlap by half, so any passage of up to STEP_WORDS words is fully contained in one of them.
WINDOW_WORDS, STEP_WORDS = 1500, 750
# The margin of a text with no discriminative stems.
BIAS = -4.0
# Minimum estimated precision and log-likelihood ratio against chance for a stem to count as discriminative.
MIN_PRECISION, MIN_EVIDENCE = 0.4, 4.0

_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Row indices within a chunk fit in this many bits.
_ROW_BITS = 15


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model holding the hashes of discriminative stems and their weights."""

    stems: np.ndarray
    weights: np.ndarray

    def score(self) -> Column:
        """Return a score from 0 to 1 based only on ``text``. Null and empty texts get the minimum, about 0.02."""

        def score_texts(texts: pa.Array) -> pa.Array:
            margins = [
                _top_window_features(chunk, self).margins(self.weights, BIAS)
                for chunk in chunk_texts(texts)
            ]
            return pa.array(sigmoid(np.concatenate([[], *margins])))

        return F.arrow_udf(score_texts, "double")(corpus.sanitized_text())


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = 10_000,
    max_unlabelled: int = 30_000,
    max_features: int = 1024,
) -> ToxicityModel:
    """Train on documents marked 1 in ``labels`` (``doc_id``, ``toxic``), using all documents as the unlabelled set.

    Training uses hash-based samples of at most ``max_positives`` and ``max_unlabelled`` full texts. Stems are
    aggregated in Spark, and only the values of the top ``max_features`` stems in each text's highest-scoring window
    are collected to the driver. ``prior`` is the fraction of toxic documents. It defaults to the positive rate among
    labelled documents, which is the only use of negative labels.

    Labels with a null id or value are ignored, and conflicting labels resolve to 1. Rows with the same id produce one
    example. If there are no positive examples, every text gets the minimum score.
    """
    ids = documents.select(corpus.doc_id()).dropna().distinct()
    valid_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    ids = materialize(ids.join(valid_labels, "doc_id", "left"))
    prior = (ids.agg(F.avg("toxic")).first()[0] or 0.0) if prior is None else prior
    positives = corpus.bounded_sample(ids.where("toxic = 1"), max_positives, "toxicity")
    unlabelled = corpus.bounded_sample(ids, max_unlabelled, "toxicity")
    sampled_ids = positives.select("doc_id", F.lit(True).alias("confirmed")).union(
        unlabelled.select("doc_id", F.lit(False))
    )
    # The broadcast is bounded by the two sample sizes.
    sample = corpus.select_texts(documents).join(F.broadcast(sampled_ids), "doc_id")
    sample = materialize(
        sample.groupBy("doc_id", "confirmed").agg(F.max("text").alias("text"))
    )

    stems = _select_discriminative_stems(sample, prior, max_features)
    if not len(stems):
        return ToxicityModel(stems, np.zeros(0))
    schema = "doc_id long, confirmed boolean, columns array<int>, values array<float>"
    # The top window depends on the weights, so fit twice: select windows with uniform weights, then with fitted ones.
    weights = np.ones(len(stems))
    for _ in range(2):
        features = sample.mapInArrow(
            partial(_build_sparse_features, ToxicityModel(stems, weights)), schema
        )
        features = features.toArrow().sort_by("doc_id")
        weights = fit_weights(
            _collect_examples(features, True),
            _collect_examples(features, False),
            len(stems),
            prior,
            BIAS,
        )
    return ToxicityModel(stems[weights > 0], weights[weights > 0])


def remove_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents that score below ``threshold``, including null and empty texts. Does not shuffle."""
    return documents.where(model.score() < threshold)


def _select_discriminative_stems(
    sample: DataFrame, prior: float, limit: int
) -> np.ndarray:
    """Return the stems that are much more frequent in positive examples than in the corpus."""
    num_positives, num_unlabelled = sample.agg(
        F.count_if("confirmed"), F.count_if(~F.col("confirmed"))
    ).first()
    stem_stats = sample.mapInArrow(
        _sum_stems, "stem long, in_positives double, in_unlabelled double"
    ).groupBy("stem")
    baseline = (F.sum("in_unlabelled") + 1) * (
        max(num_positives, 1) / max(num_unlabelled, 1)
    )
    stem_stats = stem_stats.agg(
        F.round(F.sum("in_positives"), 6).alias("seen"),
        F.round(baseline, 6).alias("expected"),
    )
    observed = F.col("seen")
    expected = F.col("expected")
    llr = observed * F.log(observed / expected) - observed + expected
    selected = stem_stats.where(
        (observed > expected)
        & (prior * observed >= MIN_PRECISION * expected)
        & (llr >= MIN_EVIDENCE)
    )
    return (
        selected.orderBy(llr.desc(), "stem").limit(limit).toArrow()["stem"].to_numpy()
    )


def _word_starts(is_letter: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_letter[1:] & ~is_letter[:-1]) + 1


def _split_into_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into sliding windows and return the windows with their row indices.

    A short text is a single window. The last window of a long text is aligned to the end of the text.
    """
    content, offsets = text_bytes(pad_texts(texts, " ", " "))
    word_offsets = np.append(_word_starts(_IS_LETTER[content]), len(content))
    windows, rows = [], []
    for row, (first_start, end) in enumerate(
        pairwise(np.searchsorted(word_offsets, offsets).tolist())
    ):
        last_start = max(first_start, end - WINDOW_WORDS)
        for start in (*range(first_start, last_start, STEP_WORDS), last_start):
            windows.append(
                content[
                    word_offsets[start] : word_offsets[min(start + WINDOW_WORDS, end)]
                ].tobytes()
            )
            rows.append(row)
    return pa.array(windows, pa.large_string()), np.array(rows)


def _extract_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, row indices and feature values of each text's distinct stems."""
    content, offsets = text_bytes(pad_texts(pc.utf8_lower(texts), " ", " "))
    is_letter = _IS_LETTER[content]
    positions = _word_starts(is_letter)
    word_counts = np.diff(np.searchsorted(positions, offsets))
    row = np.arange(len(texts)).repeat(word_counts)
    hashes = np.zeros(len(positions), np.uint64)
    packed_keys = []
    for length in range(1, STEM_BYTES.stop):
        hashes = mix64(hashes + content[positions])
        positions = positions + 1
        word_continues = is_letter[positions]
        if length in STEM_BYTES:
            packed_keys.append(
                (hashes.view(np.int64) << 1 | word_continues) << _ROW_BITS | row
            )
        hashes = hashes[word_continues]
        positions = positions[word_continues]
        row = row[word_continues]
    packed_keys, stem_counts = np.unique(
        np.concatenate(packed_keys), return_counts=True
    )
    stem, row = np.divmod(packed_keys, 1 << _ROW_BITS)
    return (
        stem,
        row,
        np.log1p(stem_counts * DENSITY_WORDS / (word_counts + PADDING_WORDS)[row]),
    )


def _iter_window_stems(
    windows: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield stem hashes, window indices and feature values for any number of windows, one chunk at a time."""
    offset = 0
    for chunk in chunk_texts(windows):
        stem, window, value = _extract_stems(chunk)
        yield stem, window + offset, value
        offset += len(chunk)


def _max_pool_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, row indices and maximum values across windows of each text's distinct stems."""
    windows, row = _split_into_windows(texts)
    stem, window, value = map(np.concatenate, zip(*_iter_window_stems(windows)))
    packed_keys = stem << _ROW_BITS | row[window]
    order = np.argsort(packed_keys, kind="stable")
    starts = run_starts(packed_keys[order])
    return *np.divmod(packed_keys[order[starts]], 1 << _ROW_BITS), np.maximum.reduceat(
        value[order], starts
    )


def _top_window_features(texts: pa.Array, model: ToxicityModel) -> SparseExamples:
    """Build one example per text from the values of the model's stems in its highest-scoring window."""
    windows, row = _split_into_windows(texts)
    feature_index, parts = pd.Index(model.stems), []
    for stem, window, value in _iter_window_stems(windows):
        column = feature_index.get_indexer(stem)
        matched = np.flatnonzero(column >= 0)
        parts.append((window[matched], column[matched], value[matched]))
    window, column, value = map(np.concatenate, zip(*parts))
    margins = SparseExamples(len(windows), window, column, value).margins(
        model.weights, BIAS
    )
    top_windows = np.lexsort((-margins, row))[run_starts(row)]
    selected = np.flatnonzero(np.isin(window, top_windows))
    selected = selected[np.argsort(window[selected], kind="stable")]
    return SparseExamples(
        len(texts), row[window[selected]], column[selected], value[selected]
    )


def _sum_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sum_by_stem(stem: np.ndarray, *value_arrays: np.ndarray) -> list[np.ndarray]:
        codes, unique_stems = pd.factorize(stem, size_hint=1 << 16)
        return [
            unique_stems,
            *(np.bincount(codes, values).astype(float) for values in value_arrays),
        ]

    for chunk in chunk_batches(batches, 4 << 20):
        partial_sums = []
        for rows in chunk_batches([chunk], 1 << 19):
            stem, row, value = _max_pool_stems(rows["text"])
            is_positive = rows["confirmed"].to_numpy(zero_copy_only=False)[row]
            partial_sums.append(
                sum_by_stem(stem, value * is_positive, value * ~is_positive)
            )
        yield pa.record_batch(
            sum_by_stem(*map(np.concatenate, zip(*partial_sums))),
            ["stem", "in_positives", "in_unlabelled"],
        )


def _build_sparse_features(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in chunk_batches(batches):
        examples = _top_window_features(rows["text"], model)
        offsets = np.searchsorted(examples.row, np.arange(len(rows) + 1))
        columns = pa.ListArray.from_arrays(offsets, examples.column.astype(np.int32))
        values = pa.ListArray.from_arrays(offsets, examples.value.astype(np.float32))
        yield rows.select(["doc_id", "confirmed"]).append_column(
            "columns", columns
        ).append_column("values", values)


def _collect_examples(features: pa.Table, is_positive: bool) -> SparseExamples:
    rows = features.filter(pc.equal(features["confirmed"], is_positive))
    row = np.arange(len(rows)).repeat(pc.list_value_length(rows["columns"]).to_numpy())
    return SparseExamples(
        len(rows),
        row,
        *(pc.list_flatten(rows[name]).to_numpy() for name in ("columns", "values")),
    )
