"""Context-tree weighting (CTW) over bytes, each decomposed into eight binary decisions.

A node is a context of up to ``depth`` bytes plus a bit prefix of the next byte. Its counts of zeros and ones give a
Krichevsky-Trofimov (KT) block probability Pe and a weighted probability Pw = (Pe + product of its children's Pw) / 2,
with Pw = Pe at full depth. A bit is predicted by mixing the KT estimates along its context path: each node weights its
own estimate by Pe / (2 Pw) and assigns the remaining weight to the next deeper node.

A *gram* is a context followed by one byte, encoded as a little-endian integer. The tree is partitioned into subtrees
by the last two bytes of the context. The shared top levels (``crown``, depths 0 and 1) have 257 * 255 nodes regardless
of corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm import parcels

SUBTREE_DEPTH = 2
MAX_DEPTH = 6


class Level(NamedTuple):
    """Per-node statistics at one depth: counts of zeros and ones, the weight of the KT estimate, and log Pw."""

    counts: np.ndarray
    own_weight: np.ndarray
    log_weighted: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, log_children: np.ndarray | None) -> "Level":
        """Build a level from each node's bit counts and the sum of its children's log Pw (None at full depth)."""
        log_kt = (
            _log_gamma(counts + 0.5).sum(axis=0)
            - _log_gamma(counts.sum(axis=0) + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(counts, np.ones(len(log_kt)), log_kt)
        log_sum = np.logaddexp(log_kt, log_children)
        return cls(counts, np.exp(log_kt - log_sum), log_sum - math.log(2))

    def mix(
        self, node: np.ndarray, bit: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability by mixing its node's KT estimate with the next deeper level's prediction."""
        kt_prob = (self.counts[bit, node] + 0.5) / (
            self.counts[0, node] + self.counts[1, node] + 1
        )
        return child_prob + self.own_weight[node] * (kt_prob - child_prob)


def code_lengths(counts_df: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in ``bits`` of each ``gram``'s last byte, after training on each gram ``count`` times.

    Grams with a count of 0 are scored without affecting the model. ``counts_df`` is read twice. A task holds one
    subtree in memory, which has at most 256 ** (depth - 1) grams regardless of corpus size.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH} bytes")
    last_two_bytes = F.shiftright("gram", 8 * (depth - SUBTREE_DEPTH)).bitwiseAND(
        0xFFFF
    )
    # Multiplying modulo a prime permutes the subtree ids, spreading out large subtrees to reduce skew.
    subtrees_df = counts_df.withColumn("bucket", last_two_bytes * 40503 % 65537)
    schema = "parent long, zeros double, ones double, log_weighted double"
    roots_df = parcels.apply_per_bucket(
        subtrees_df, partial(_summarize_subtree_roots, depth), schema
    )
    top_levels = _build_top_levels(
        roots_df.groupBy("parent").sum("zeros", "ones", "log_weighted").toArrow()
    )
    return parcels.apply_per_bucket(
        subtrees_df,
        partial(_subtree_code_lengths, depth, top_levels),
        "gram long, bits double",
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values.ravel())
    return np.fromiter(map(math.lgamma, uniques), float, len(uniques))[codes].reshape(
        values.shape
    )


def _binary_decisions(grams: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return eight nodes and bits per gram. A node id is the context plus one byte: a leading 1 and the bit prefix."""
    symbol, context = np.divmod(grams[:, None], 1 << 8 * depth)
    prefixes = (symbol | 256) >> np.arange(7, -1, -1)
    return (context << 8 | prefixes >> 1).ravel(), (prefixes & 1).ravel()


def _parent_nodes(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent by dropping the oldest byte of its context."""
    return nodes >> 16 << 8 | nodes & 255


def _iter_levels_bottom_up(
    subtree: pa.Table, depth: int
) -> Iterator[tuple[Level, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each level, its nodes, and each decision's node index and bit, from full depth up to the subtree roots."""
    nodes, bit = _binary_decisions(subtree["gram"].to_numpy(), depth)
    frequencies = np.repeat(subtree["count"].to_numpy(), 8)
    counts, log_weighted, index = (
        [frequencies * (1 - bit), frequencies * bit],
        None,
        np.arange(len(bit)),
    )
    for _ in range(depth - SUBTREE_DEPTH + 1):
        codes, nodes = pd.factorize(nodes)
        log_children = (
            None if log_weighted is None else np.bincount(codes, log_weighted)
        )
        level = Level.of(
            np.array([np.bincount(codes, row) for row in counts]), log_children
        )
        index = codes[index]
        yield level, nodes, index, bit
        nodes, counts, log_weighted = (
            _parent_nodes(nodes),
            level.counts,
            level.log_weighted,
        )


def _summarize_subtree_roots(depth: int, subtree: pa.Table) -> pa.Table:
    *_, (level, nodes, _, _) = _iter_levels_bottom_up(subtree, depth)
    return pa.table(
        [_parent_nodes(nodes), *level.counts, level.log_weighted],
        ["parent", "zeros", "ones", "log_weighted"],
    )


def _build_top_levels(root_totals: pa.Table) -> tuple[Level, Level]:
    """Build the levels at depths 1 and 0, indexed by node id."""
    parent, *columns = (column.to_numpy() for column in root_totals.columns)
    dense = np.zeros((3, 1 << 16))
    dense[:, parent] = columns
    level_one = Level.of(dense[:2], dense[2])
    counts = level_one.counts.reshape(2, 256, 256)
    log_children = level_one.log_weighted.reshape(256, 256)
    return level_one, Level.of(counts.sum(axis=1), log_children.sum(axis=0))


def _subtree_code_lengths(
    depth: int, crown: tuple[Level, Level], subtree: pa.Table
) -> pa.Table:
    probability = 0.5
    for level, nodes, index, bit in _iter_levels_bottom_up(subtree, depth):
        probability = level.mix(index, bit, probability)
    for level in crown:
        nodes = _parent_nodes(nodes)
        probability = level.mix(nodes[index], bit, probability)
    return pa.table(
        {
            "gram": subtree["gram"],
            "bits": -np.log2(probability).reshape(-1, 8).sum(axis=1),
        }
    )
