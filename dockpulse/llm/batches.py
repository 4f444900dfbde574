"""Vectorized text processing helpers for Arrow batches."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target chunk size. Limits memory use, since intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, which bounds the number of rows in a chunk.
ROW_BYTES = 64


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``chunk_bytes`` bytes without splitting any text."""
    for start, end in _chunk_bounds(texts, chunk_bytes):
        yield texts[start:end]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``chunk_bytes`` bytes, based on the ``text`` column."""
    for batch in batches:
        for start, end in _chunk_bounds(batch["text"], chunk_bytes):
            yield batch[start:end]


def _chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64)
        // chunk_bytes
    )
    return pairwise([*run_starts(chunk_ids).tolist(), len(texts)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each text."""
    prefix, suffix, separator = (
        pa.scalar(value, texts.type) for value in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Encode each sliding window of ``width`` bytes (at most 7) as a little-endian integer, zero-padding the end."""
    windows = np.ndarray(
        len(data), "<i8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    return windows & (1 << 8 * width) - 1


class Words:
    """Flattened words from a batch of texts, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        self.strings: pa.Array = tokens.flatten().filter(is_word)
        self.owner: np.ndarray = (
            pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        )
        self.counts = np.bincount(self.owner, minlength=len(texts))
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])

    def __len__(self) -> int:
        return len(self.strings)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @cached_property
    def ids(self) -> np.ndarray:
        """Dictionary-encoded word IDs, comparable only within this batch."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, stable across tasks."""
        vocabulary = self._encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.ids]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.offsets]
        )

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, keeping only those selected by ``mask`` if given."""
        strings, offsets = self.strings, self.offsets
        if mask is not None:
            strings = strings.filter(mask)
            offsets = np.concatenate([[0], np.cumsum(self.per_text(mask))])
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, strings),
            pa.scalar(" ", strings.type),
        )

    def window_fits(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return whether the window of ``width`` words at each start index stays within one text."""
        return starts + width <= self.offsets[1:][self.owner[starts]]

    def covered(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by at least one window."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size)
                - np.bincount(starts + width, minlength=size)
            )[:-1]
            > 0
        )

    def repeated_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of n-grams repeated within a text, and group IDs shared by the duplicates.

        Uses prefix doubling instead of hashing, so matches are exact. Each n-gram is keyed by the IDs of two shorter
        n-grams that cover it, and can repeat only if both of them do.
        """
        num_words, current_width = len(self), 1
        starts = np.arange(num_words)
        keys = self.owner * num_words + self.ids
        while True:
            group_ids, _ = pd.factorize(keys)
            is_repeated = np.bincount(group_ids)[group_ids] > 1
            starts = starts[is_repeated]
            group_ids = group_ids[is_repeated]
            if current_width == width:
                return starts, group_ids
            step = min(current_width, width - current_width)
            current_width += step
            group_id_by_start = np.full(num_words + step, -1)
            group_id_by_start[starts] = group_ids
            suffix_ids = group_id_by_start[starts + step]
            can_extend = (suffix_ids >= 0) & self.window_fits(starts, current_width)
            starts = starts[can_extend]
            keys = group_ids[can_extend] * num_words + suffix_ids[can_extend]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
