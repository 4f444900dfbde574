"""Parse and build object keys for landed files: ``NETWORK/YYYY/MM/DD/DATASET_YYYYMMDDTHHMMSS.json``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_DATASETS = ("station_information", "station_status")
CURATED_DATASET = "curated"


def poll_columns(*datasets: str) -> dict[str, Column]:
    """Parse ``network`` and ``poll_ts`` from ``object_key``.

    ``poll_ts`` is null if the key is malformed, belongs to another dataset, has an invalid timestamp, or has date
    directories that do not match its timestamp.
    """
    key = F.col("object_key")
    pattern = rf"\A[^/]+/(?!0000)(\d{{4}})/(\d\d)/(\d\d)/(?:{'|'.join(datasets)})_\1\2\3T(\d\d)(\d\d)(\d\d)\.json\z"
    timestamp_str = F.when(
        key.rlike(pattern), F.regexp_replace(key, pattern, "$1-$2-$3 $4:$5:$6")
    )
    return {
        "network": F.substring_index(key, "/", 1),
        "poll_ts": timestamp_str.try_cast("timestamp_ntz"),
    }


def feed_name() -> Column:
    """Extract the feed name ('information' or 'status') from a valid feed key."""
    return F.split_part("object_key", F.lit("_"), F.lit(-2))


def object_key(dataset: str) -> Column:
    """Build the object key for a ``dataset`` document from ``network`` and ``poll_ts``."""
    pattern = r"(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)"
    key_suffix = F.regexp_replace(
        F.col("poll_ts").cast("string"),
        pattern,
        f"/$1/$2/$3/{dataset}_$1$2$3T$4$5$6.json",
    )
    return F.concat("network", key_suffix)


def normalize_lake_key(network: Column, curated_name: str) -> Column:
    """Normalize ``object_key`` by prepending the network and replacing ``curated_name`` with the standard name.

    If the lake uses a custom ``curated_name``, files that have the standard dataset name are invalid. Inserting ``./``
    keeps their keys invalid after normalization.
    """
    key = F.col("object_key")
    prefix, dataset, suffix = (
        F.regexp_extract(key, r"\A(.*/)([^/]+)(_[^/_]*)\z", group)
        for group in (1, 2, 3)
    )
    renamed_key = F.when(
        dataset == curated_name, F.concat(prefix, F.lit(CURATED_DATASET), suffix)
    )
    normalized_key = renamed_key.when(
        dataset == CURATED_DATASET, F.concat(F.lit("./"), key)
    ).otherwise(key)
    return F.concat(network, F.lit("/"), normalized_key)
