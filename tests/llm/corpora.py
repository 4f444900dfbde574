"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

type Rows = list[tuple[int | None, str | None]]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "score",
    "words",
    "fingerprint",
    "seed",
    "bucket",
    "n_words",
    "spans",
    "toxic",
    "_salt",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random lowercase words of two to four syllables, with few repeats."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfglmnprst" for vowel in "aeioué"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, empty and very long texts, duplicate rows and IDs, extreme IDs and unusual characters."""
    shared_text = generate_text(1, 60)
    return [
        (1, shared_text),
        (2, None),
        (3, ""),
        (4, " \t\r\n\x0b\x0c "),
        (5, "one"),
        (6, "Two WORDS"),
        (7, shared_text),
        (7, shared_text),
        (8, f"{generate_text(2, 30)}\n{shared_text}"),
        (8, f"{shared_text.upper()} {generate_text(3, 40)}"),
        (None, shared_text),
        (None, generate_text(4, 40)),
        (None, None),
        (
            9,
            f"{generate_text(4, 40)}  {generate_text(3, 40)}\n\n{generate_text(2, 30)}",
        ),
        (10, "É é \x00 \x1c\x85   İK 😀😀 漢字 <|endoftext|> it's  \n"),
        (11, generate_text(5, 30_000)),
        (12, "again " * 500),
        (13, "again " * 20),
        (-(2**63), generate_text(6, 25)),
        (2**63 - 1, generate_text(6, 25)),
    ]


def create_corpus_df(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names conflict with those used by the operators."""
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        partitions
    )
    return documents.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def split_words(text: str | None) -> list[bytes]:
    """Split the UTF-8 encoded text on ASCII whitespace."""
    return (text or "").encode().split()


def get_word_ngrams(words: list, n: int) -> list[tuple]:
    """Return all n-grams of ``n`` consecutive words."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
