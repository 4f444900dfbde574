"""Benchmark decontamination with spaced seeds, using only built-in Spark functions.

A document overlaps a benchmark item if a 13-word window from each differs in at most two positions. A *seed* hashes
the words at a mask's 1 positions and ignores those at its 0 positions. The two masks are chosen so that, for any two
substitutions in 13 words, at least one mask selects only unchanged words, so no overlap is missed. Every seed hit is
then verified against the surrounding words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm import corpus
from dockpulse.operators.skew import salted_join
from dockpulse.session import materialize

WINDOW = 13
MAX_SUBSTITUTIONS = 2
MASKS = ("111111", "11001010011")
# A window containing a seed starts at most this many words before it.
_CONTEXT_WORDS = WINDOW - min(map(len, MASKS))
# The Bloom filter has one row per slot, so at most 2 ** 22 rows of two longs regardless of benchmark size.
_SLOT_BITS = 22
_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"


def find_overlaps(documents_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Return each overlapping pair of ``row`` key and ``item_id``, with ``first_hit``, ``last_hit`` and ``similarity``.

    Hits are word positions, and similarity is the fraction of matching words in the best window.

    Words are case-insensitive runs of letters and digits. Items of six to ten words must match exactly and in full;
    shorter or null items are insufficient evidence and never match. A passage shared by several items is reported
    under each item's id.

    Only a bounded-size Bloom filter of the benchmark's seeds is broadcast, not the benchmark itself. The few corpus
    seeds that pass it are shuffled with their surrounding words, and adaptive query execution splits partitions skewed
    by frequently copied items.
    """
    matches_df, passage_items_df = _match_passages(documents_df, benchmark_df)
    grouped_overlaps = matches_df.join(passage_items_df, "passage_key").groupBy(
        "row", "item_id"
    )
    return grouped_overlaps.agg(
        F.min("first_hit").alias("first_hit"),
        F.max("last_hit").alias("last_hit"),
        F.max("similarity").alias("similarity"),
    )


def flag_contaminated(documents_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count and best ``similarity`` (0 if clean).

    Null and empty texts are clean, as are all rows if the benchmark is empty. Rows with duplicate or null ids are each
    evaluated on their own text. Items are counted by distinct id, with null counting as one id.
    """
    matches_df, passage_items_df = _match_passages(documents_df, benchmark_df)
    passage_keys = F.sort_array(F.collect_list("passage_key")).alias("passages")
    contaminated_df = matches_df.groupBy("row").agg(
        passage_keys, F.max("similarity").alias("similarity")
    )
    contaminated_df = materialize(
        contaminated_df.withColumn("set_key", _digest("passages"))
    )

    # Count items once per distinct passage set, so a common preamble does not cause a row-by-item join explosion.
    passage_sets_df = contaminated_df.select(
        "set_key", F.explode("passages").alias("passage_key")
    ).distinct()
    set_items_df = (
        passage_sets_df.join(passage_items_df, "passage_key")
        .select("set_key", "item_id")
        .distinct()
    )
    item_counts_df = set_items_df.groupBy("set_key").agg(F.count("*").alias("n_items"))
    contaminated_df = salted_join(
        contaminated_df.drop("passages"), item_counts_df, "set_key", spread_by="row"
    )
    result_df = (
        documents_df.select(corpus.row_key().alias("row"))
        .join(contaminated_df, "row", "left")
        .fillna(0)
    )
    return result_df.select(
        "row.doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "similarity",
    )


def remove_contaminated(documents_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Drop the documents that ``flag_contaminated`` would flag."""
    join_key = corpus.temp_column_name()
    matches_df, _ = _match_passages(documents_df, benchmark_df)
    contaminated_df = materialize(
        matches_df.select(F.col("row").alias(join_key)).distinct()
    )
    return (
        documents_df.withColumn(join_key, corpus.row_key())
        .join(contaminated_df, join_key, "left_anti")
        .drop(join_key)
    )


def _match_passages(
    documents_df: DataFrame, benchmark_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the verified hits per ``row`` and ``passage_key``, and the mapping of ``passage_key`` to ``item_id``.

    Passages shared by several items are deduplicated before comparison.
    """
    min_matches = F.least(F.size("words"), F.lit(WINDOW - MAX_SUBSTITUTIONS)).alias(
        "needed"
    )
    items_df = _add_seeds(benchmark_df.select("item_id", _tokenize()))
    items_df = items_df.select(
        "item_id", "seed", _seed_context().alias("passage"), min_matches
    )
    passage_key = _digest("seed", "passage", "needed").alias("passage_key")
    passages_df = materialize(
        items_df.drop("item_id").distinct().select("*", passage_key)
    )

    bloom_df = passages_df.groupBy(_slot()).agg(F.bit_or(_slot_bits()).alias("bits"))
    seeds_df = _add_seeds(
        documents_df.select(corpus.row_key().alias("row"), _tokenize())
    )
    candidates_df = seeds_df.select("*", _slot()).join(F.broadcast(bloom_df), "slot")
    candidates_df = candidates_df.where(
        F.col("bits").bitwiseAND(_slot_bits()) == _slot_bits()
    )
    hits_df = candidates_df.select(
        "row", "position", "seed", _seed_context().alias("surroundings")
    ).join(passages_df, "seed")

    verified_df = hits_df.withColumn("equal_words", _max_matching_words()).where(
        F.col("equal_words") >= F.col("needed")
    )
    window_size = F.when(
        F.col("needed") < WINDOW - MAX_SUBSTITUTIONS, F.col("needed")
    ).otherwise(WINDOW)
    matches_df = verified_df.groupBy("row", "passage_key").agg(
        F.min("position").cast("long").alias("first_hit"),
        F.max("position").cast("long").alias("last_hit"),
        F.max(F.col("equal_words") / window_size).alias("similarity"),
    )
    return matches_df, items_df.select(passage_key, "item_id").distinct()


def _digest(*columns: str) -> Column:
    """Hash the columns into a key. They are serialized to JSON first because Spark's hashes skip nulls in arrays."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def _tokenize() -> Column:
    return F.array_remove(
        F.split(F.lower(corpus.sanitized_text()), _SEPARATORS), ""
    ).alias("words")


def _add_seeds(df: DataFrame) -> DataFrame:
    """Explode each row into one ``seed`` per mask and ``position`` where the mask fits within ``words``."""
    seed_index = F.col("turn")
    position = F.col("position")
    seed_exprs = []
    for mask_index, mask in enumerate(MASKS):
        seed_words = (
            F.get("words", position + offset)
            for offset, digit in enumerate(mask)
            if digit == "1"
        )
        mask_applies = (seed_index % len(MASKS) == mask_index) & (
            position + len(mask) <= F.size("words")
        )
        seed_exprs.append(
            F.when(mask_applies, F.xxhash64(F.lit(mask_index), *seed_words))
        )
    return (
        df.withColumn(
            "turn", F.explode(F.sequence(F.lit(0), len(MASKS) * F.size("words")))
        )
        .withColumn("position", (seed_index / len(MASKS)).cast("int"))
        # Wrap the seed in a generator so it is evaluated once; otherwise each filter on it would recompute the hash.
        .withColumn("seed", F.explode(F.array(F.coalesce(*seed_exprs))))
        .where(F.col("seed").isNotNull())
    )


def _slot() -> Column:
    return F.shiftrightunsigned("seed", 64 - _SLOT_BITS).alias("slot")


def _slot_bits() -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )


def _seed_context() -> Column:
    """Return the words spanned by all windows that can contain the seed at ``position``, padded with nulls."""
    return F.array(
        *(
            F.get("words", F.col("position") + offset)
            for offset in range(-_CONTEXT_WORDS, WINDOW)
        )
    )


def _max_matching_words() -> Column:
    match_flags = F.zip_with(
        "surroundings",
        "passage",
        lambda left, right: F.coalesce(left == right, F.lit(False)),
    )

    def count_best_window_matches(flags: Column) -> Column:
        windows = (
            F.slice(flags, start + 1, WINDOW) for start in range(_CONTEXT_WORDS + 1)
        )
        return F.greatest(
            *(F.size(F.array_remove(window, False)) for window in windows)
        )

    return F.transform(F.array(match_flags), count_best_window_matches)[0]
