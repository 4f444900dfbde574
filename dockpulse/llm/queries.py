"""Queries that run each operator on a folder of tables with production settings and return compact reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm import (
    corpus,
    decontamination,
    language_model,
    licenses,
    packing,
    pii,
    quality,
    repeats,
    simhash,
    token_shards,
    toxicity,
)
from dockpulse.llm.license_templates import NOTICES, PHRASES
from dockpulse.session import scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the hard filters and the quality classifier."""
    classified_df = quality.classify_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified_df.select("doc_id", *stat_columns, "base_failed", "kept", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction. A third of the documents are held out from training."""
    documents = read_table(spark, folder, "documents")
    held_out = corpus.in_fold(1, 3)
    model = toxicity.train_toxicity(
        documents.where(~held_out), read_table(spark, folder, "labels").where(~held_out)
    )
    scored_df = documents.select(
        corpus.doc_id(), held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def balanced_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in cost-balanced 2048-token sequences, with a checksum of its token ids."""
    pieces = packing.with_checksum(
        packing.pack_balanced(read_table(spark, folder, "documents"))
    )
    return pieces.drop("ids")


def token_shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id shards to a new scratch folder and return a manifest of segment locations."""
    path = scratch_folder(spark, "token-shards")
    return token_shards.write_token_shards(
        read_table(spark, folder, "documents"), path
    ).withColumn("path", F.lit(path))


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's plain license phrase positions, plus the labels and top score of all verified spans."""

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(spans_col).label)), ",")

    scanned_df = licenses.scan_licenses(
        read_table(spark, folder, "documents"), PHRASES + NOTICES
    )
    return scanned_df.withColumn(
        "phrases", F.filter("spans", lambda span: span.template < len(PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        format_labels("phrases").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's span count per strict PII kind, a digest of those spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.STRICT_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.STRICT_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents. Return removed word counts and remaining-text digests."""
    deduped_df = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for a few word substitutions."""
    documents = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.flag_contaminated(documents, benchmark)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return word- and byte-level log probabilities per document, holding a seventh of documents out from training."""
    return language_model.score_documents(
        read_table(spark, folder, "documents"), held_out=corpus.in_fold(2, 7)
    )
