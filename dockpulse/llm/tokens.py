"""Tokenization for sequence packing: an encoder and pools of tokenized documents sized to fit in task memory."""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from dockpulse.llm.batches import chunk_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Pre-tokenization pattern for byte-level BPE. The standard pattern also splits off the last character of a whitespace
# run. That split is done in a separate step first, because a lookahead would slow down the regex engine.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
_WHITESPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_WHITESPACE_RUN = re.compile(f"{_WHITESPACE}{_WHITESPACE}+")
# Per-document overhead, in tokens, counted towards the pool size. This bounds the number of documents in a pool.
DOCUMENT_TOKENS = 32


class Encoder:
    """Encodes text to token ids using a ``tokenizers`` file, with ``add_special_tokens=False``.

    The file (``byte_bpe_50k.json`` in ``$TOKENIZER_DIR`` by default) is read once and serialized with the tasks. Plain
    byte-level BPE runs on tiktoken, which produces the same ids several times faster. Other tokenizers, and any text
    containing a special token, fall back to ``tokenizers``.
    """

    def __init__(self, path: str | os.PathLike | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        config = json.loads(self._definition)
        self._ranks = _merge_ranks(config)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self.largest_id: int = max(
            Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` as a uint32 array."""
        if not self._ranks or any(token in text for token in self._added_tokens):
            return np.array(
                self._general.encode(text, add_special_tokens=False).ids, np.uint32
            )
        split_points = (
            run.end() - 1
            for run in _WHITESPACE_RUN.finditer(text)
            if run.end() < len(text)
        )
        parts = (
            text[start:end] for start, end in pairwise([0, *split_points, len(text)])
        )
        return np.concatenate(
            [self._fast.encode_to_numpy(part, disallowed_special=()) for part in parts]
        )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is a plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsupported_options = any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or has_unsupported_options
        or not is_byte_level
    ):
        return None
    # The file encodes printable Latin-1 bytes as themselves and all other bytes as code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    codepoint_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    merged = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    tokens = [*map(chr, [*printable, *codepoint_to_byte]), *merged]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens) or np.any(
        np.diff([vocab[token] for token in merged]) <= 0
    ):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in tokens
    }


@dataclass(frozen=True)
class DocumentPool:
    """The ``doc_ids`` and ``tokens`` of a group of documents that are packed together."""

    doc_ids: list[int | None]
    tokens: list[np.ndarray]

    @property
    def lengths(self) -> list[int]:
        """The number of tokens in each document."""
        return [len(ids) for ids in self.tokens]


def encode_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int, pool_tokens: int
) -> Iterator[DocumentPool]:
    """Tokenize a partition's documents, append ``eos_id`` to each, and yield pools of about ``pool_tokens`` tokens."""
    eos = np.array([eos_id], np.uint32)
    pool = DocumentPool([], [])
    pool_size = 0
    for rows in chunk_batches(batches):
        for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
            pool.doc_ids.append(doc_id)
            pool.tokens.append(np.concatenate([encoder.encode(text), eos], dtype="<u4"))
            pool_size += len(pool.tokens[-1]) + DOCUMENT_TOKENS
            if pool_size >= pool_tokens:
                yield pool
                pool, pool_size = DocumentPool([], []), 0
    if pool_size:
        yield pool
