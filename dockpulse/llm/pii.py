"""PII detection and redaction: one Aho-Corasick pass finds anchors, and local parsers expand them into spans."""

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm import corpus
from dockpulse.llm.batches import chunk_batches, chunk_texts
from dockpulse.llm.pii_parsers import Parser, Span, iter_anchors

# Kinds detected without context. Matches are leftmost and do not overlap within a kind.
STRICT_KINDS = ("email", "ip", "card", "phone")
# The other kinds need a context keyword or checksum, are extracted from a longer digit run, or are IPv6 addresses.
KINDS = (
    *STRICT_KINDS,
    "other_ip",
    "other_card",
    "other_phone",
    "account",
    "address",
    "secret",
)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, an array of (``kind``, ``start``, ``end``) structs.

    Spans are sorted in ``KINDS`` order, then by start. Offsets are zero-based code points, and ``end`` is exclusive.
    Spans of different kinds may overlap. Null or empty text has no spans. Does not shuffle.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return corpus.select_texts(documents).mapInArrow(_scan_batches, schema)


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``, and update ``n_chars`` if present.

    Overlapping spans are merged and use the first span's placeholder. No rows are dropped, and null text stays null.
    """
    redacted_col = corpus.temp_column_name()
    updates = {"text": F.coalesce(redacted_col, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.coalesce(
            F.length(redacted_col).cast(documents.schema["n_chars"].dataType), "n_chars"
        )
    redacted_df = documents.withColumn(
        redacted_col, F.arrow_udf(_redact_batches, "string")(corpus.sanitized_text())
    )
    return redacted_df.withColumns(updates).drop(redacted_col)


class PiiScanner:
    """Detects and redacts PII in one text at a time."""

    def __init__(self) -> None:
        self._automaton = ahocorasick.Automaton()
        for anchor, parser in iter_anchors():
            self._automaton.add_word(anchor, (len(anchor), parser))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in ``text``, sorted by kind and then by start."""
        consumed_offsets: dict[Parser, int] = defaultdict(int)
        spans = set()
        for last_index, (length, parser) in self._automaton.iter(text):
            start = last_index + 1 - length
            if start >= consumed_offsets[parser]:
                consumed_offsets[parser], new_spans = parser(
                    text, start, last_index + 1, consumed_offsets[parser]
                )
                spans.update(new_spans)
        return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1:]))

    def redacted(self, text: str) -> str | None:
        """Return ``text`` with PII replaced by placeholders, or None if no PII is found."""
        parts, cursor = [], 0
        for kind, start, end in sorted(self.spans(text), key=lambda span: span[1]):
            if start >= cursor:
                parts += [
                    text[cursor:start],
                    f"[{kind.removeprefix('other_').upper()}]",
                ]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = PiiScanner()
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )
    for batch in chunk_batches(batches):
        spans = pa.array(
            [scanner.spans(text) for text in batch["text"].to_pylist()],
            pa.list_(span_type),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})


def _redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    scanner = PiiScanner()
    for texts in batches:
        yield pa.array(
            [
                scanner.redacted(text)
                for chunk in chunk_texts(texts)
                for text in chunk.to_pylist()
            ],
            texts.type,
        )
