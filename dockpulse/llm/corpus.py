"""Column expressions and DataFrame transformations shared by the operators."""

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``."""
    return documents_df.select(doc_id(), sanitized_text())


def row_key() -> Column:
    """Return a composite key that identifies documents even with null or duplicate ids. Only duplicate rows share it.

    The key keeps the same type when read back from a table, so joins on it need no cast and downstream steps can
    reuse the join's partitioning.
    """
    return F.struct(doc_id(), F.xxhash64(sanitized_text())).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sort_partitions_deterministically(df: DataFrame) -> DataFrame:
    """Sort within partitions so that tasks that batch adjacent rows produce the same batches on retry."""
    return df.sortWithinPartitions("doc_id", "text")


def bounded_sample(df: DataFrame, limit: int, salt: str) -> DataFrame:
    """Sample up to ``limit`` rows with the smallest ``doc_id`` hashes, independently of partitioning.

    Rows are prefiltered by hash so that only slightly more than ``limit`` rows in total reach the sort.
    """
    fraction = (limit + 6 * math.sqrt(limit)) / max(df.count(), 1)
    normalized_hash = F.xxhash64("doc_id", F.lit(salt)) / 2.0**64 + 0.5
    return (
        df.where(normalized_hash <= fraction)
        .orderBy(normalized_hash, *df.columns)
        .limit(limit)
    )
