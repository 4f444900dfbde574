"""Multi-pattern substring search without a cross join of terms and texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.operators.skew import repartition_across_cores, uniform_salted_join

ANCHOR_LENGTH = 4


def find_best_matches(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each ``term`` found in a ``text`` with the minimum ``rank`` of the matching texts. Empty terms never match.

    Short terms are matched against all substrings of the same length. Longer terms use their prefix as an anchor: each
    text's distinct anchors are joined first, and substrings of those terms' lengths are generated only where one matches.
    The work per text does not grow with the number of terms. Substrings are aggregated to their minimum rank before the
    shuffle and the anchor join is salted, so a substring common to most texts does not cause skew.
    """
    terms = terms.select("term").where(F.col("term") != "").distinct()
    texts = repartition_across_cores(
        texts.where(F.col("text") != "")
        .groupBy("text")
        .agg(F.min("rank").alias("rank")),
        "rank",
    )
    long_terms = terms.where(F.length("term") > ANCHOR_LENGTH)
    anchors = long_terms.groupBy(F.substring("term", 1, ANCHOR_LENGTH).alias("anchor"))
    anchors = anchors.agg(F.collect_set(F.length("term")).alias("lengths"))

    # Drop the text column so that long texts are not duplicated for every anchor.
    text_anchors = texts.select(
        "rank", F.explode(_distinct_substrings(F.lit(ANCHOR_LENGTH))).alias("anchor")
    )
    matched = uniform_salted_join(
        text_anchors, anchors, "anchor", spread_by="rank"
    ).withColumn("size", F.explode("lengths"))
    sizes = matched.groupBy("rank").agg(F.collect_set("size").alias("sizes"))

    short_sizes = F.sequence(F.lit(1), F.lit(ANCHOR_LENGTH))
    substrings = (
        texts.join(sizes, "rank", "left")
        .withColumn(
            "size", F.explode(F.concat(short_sizes, F.coalesce("sizes", F.array())))
        )
        .select("rank", F.explode(_distinct_substrings(F.col("size"))).alias("term"))
    )
    return (
        substrings.groupBy("term")
        .agg(F.min("rank").alias("rank"))
        .join(terms, "term", "left_semi")
    )


def _distinct_substrings(size: Column) -> Column:
    """Return the distinct substrings of ``text`` with length ``size``."""
    last_start = F.length("text") - size + 1
    starts = F.when(last_start > 0, F.sequence(F.lit(1), last_start))
    return F.array_distinct(
        F.transform(starts, lambda start: F.substr("text", start, size))
    )
