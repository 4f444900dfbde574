"""License detection by diagonal voting, using only built-in Spark functions.

Every word k-gram in a text is joined to the templates' k-grams on its hash. Each hit votes for a *diagonal*: its
position in the text minus its position in the template. An exact copy puts all its votes on one diagonal, and each
inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals are therefore merged into a span,
which is verified by checking which template words it actually contains.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.llm import corpus
from dockpulse.llm.license_templates import NOTICES, PHRASES, Template

GRAM_WORDS = 3
# Templates with only this many words are matched using grams of the same length.
SHORT_GRAM_WORDS = 2
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    max_drift: int = 3,
    min_score: float = 0.75,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and verified template ``spans``, ordered by position in the text.

    A span has a zero-based ``first_word`` and ``last_word``, the ``template`` index and ``label``, and a ``score`` (the
    fraction of template words matched). Diagonals are merged if they are at most ``max_drift`` words apart. Words are
    runs of ASCII letters, digits and non-ASCII characters; only ASCII letters are lowercased.

    Null or empty texts have no words and no spans. Templates need at least two words to match, and each occurrence of
    an exact-match template produces a separate span. Texts are read once, and only their hits are shuffled.
    """
    templates_df = _build_templates_df(documents_df.sparkSession, templates)
    # The templates are literals already embedded in the query plan, so they are small enough to broadcast.
    spans_df = _merge_adjacent_diagonals(
        _count_diagonal_votes(documents_df, templates_df), max_drift
    ).join(F.broadcast(templates_df), "template", "left")

    score = F.size("agreeing") / F.size("wording")
    matched_words = F.transform("agreeing", lambda pos: F.col("wording")[pos])
    has_key_words = F.size(F.array_except("key_words", matched_words)) == 0
    is_verified = has_key_words & (
        score >= F.when(F.col("is_exact"), 1.0).otherwise(min_score)
    )
    span = F.struct(
        "first_word", "last_word", "template", "label", score.alias("score")
    )
    scanned_df = spans_df.groupBy("row", "n_words").agg(
        F.sort_array(F.collect_list(F.when(is_verified, span))).alias("spans"),
        F.max(F.when(F.col("template").isNull(), F.col("votes"))).alias("copies"),
    )
    doc_id_per_input_row = F.explode(
        F.array_repeat("row.doc_id", F.col("copies").cast("int"))
    )
    return scanned_df.select(doc_id_per_input_row.alias("doc_id"), "n_words", "spans")


def _tokenize(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowercased, _SEPARATORS), "")


def _gram_hash(words_col: str, start: Column, width: Column) -> Column:
    def hash_words(num_words: int) -> Column:
        return F.xxhash64(
            *(F.get(words_col, start + offset) for offset in range(num_words))
        )

    gram_hash = F.when(width == GRAM_WORDS, hash_words(GRAM_WORDS)).otherwise(
        hash_words(SHORT_GRAM_WORDS)
    )
    return F.when((start >= 0) & (start + width <= F.size(words_col)), gram_hash)


def _build_templates_df(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = F.array(*(F.lit(list(template)) for template in templates)).cast(
        "array<array<string>>"
    )
    label, text, key_words = (
        F.col("fields")[index] for index in range(len(Template._fields))
    )
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.posexplode(rows).alias("template", "fields"))
        .select(
            "template",
            label.alias("label"),
            _tokenize(text).alias("wording"),
            _tokenize(key_words).alias("key_words"),
        )
        .withColumn("is_exact", F.size("key_words") == 0)
    )


def _count_diagonal_votes(
    documents_df: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Count ``votes`` per row, template and diagonal, and collect the template positions that match on that diagonal.

    Each row also emits one sentinel vote with a null template, so rows without hits are preserved in the same pass.
    """
    template_pos = F.col("at")
    width = F.when(F.size("wording") < GRAM_WORDS, SHORT_GRAM_WORDS).otherwise(
        GRAM_WORDS
    )
    template_grams_df = templates_df.select(
        "template", "is_exact", "wording", F.posexplode("wording").alias("at", "word")
    )
    template_grams_df = template_grams_df.withColumn(
        "gram", _gram_hash("wording", template_pos, width)
    )

    # Two slots per word, one for each gram width. Slot -1 is the row's sentinel vote.
    slot = F.col("slot")
    doc_pos = F.shiftright(slot, 1)
    width = F.when(slot % 2 == 0, GRAM_WORDS).otherwise(SHORT_GRAM_WORDS)
    doc_grams_df = (
        documents_df.select(
            corpus.row_key().alias("row"),
            _tokenize(corpus.sanitized_text()).alias("words"),
        )
        .select(
            "row",
            "words",
            F.explode(F.sequence(F.lit(-1), 2 * F.size("words") - 1)).alias("slot"),
        )
        .withColumn("gram", _gram_hash("words", doc_pos, width))
    )
    hits_df = doc_grams_df.join(F.broadcast(template_grams_df), "gram", "left").where(
        F.col("template").isNotNull() | (slot < 0)
    )

    # Compare the actual words to rule out hash collisions and count matches between two nearby edits. A higher-order
    # function would break whole-stage codegen here, causing the full word array to be copied for each hit.
    diagonal = doc_pos - template_pos
    nearby_positions = (
        template_pos + offset for offset in range(-GRAM_WORDS, 2 * GRAM_WORDS)
    )
    matched_positions = [
        F.when(F.get("wording", pos) == F.get("words", pos + diagonal), pos).otherwise(
            -1
        )
        for pos in nearby_positions
    ]
    aligned_df = hits_df.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        "template",
        "is_exact",
        diagonal.cast("long").alias("diagonal"),
        F.array_remove(F.array(*matched_positions), -1).alias("agreeing"),
    )
    return aligned_df.groupBy("row", "n_words", "template", "is_exact", "diagonal").agg(
        F.count("*").alias("votes"), _collect_array_union("agreeing")
    )


def _merge_adjacent_diagonals(diagonals_df: DataFrame, max_drift: int) -> DataFrame:
    diagonal = F.col("diagonal")
    window_spec = Window.partitionBy("row", "template").orderBy("diagonal")
    continues_span = ~F.col("is_exact") & (
        diagonal - F.lag(diagonal).over(window_spec) <= max_drift
    )
    return (
        diagonals_df.withColumn("opens", F.when(continues_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(window_spec))
        .groupBy("row", "n_words", "template", "span")
        .agg(
            F.sum("votes").alias("votes"),
            F.min(diagonal + F.array_min("agreeing")).alias("first_word"),
            F.max(diagonal + F.array_max("agreeing")).alias("last_word"),
            _collect_array_union("agreeing"),
        )
    )


def _collect_array_union(array_col: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col))).alias(array_col)
