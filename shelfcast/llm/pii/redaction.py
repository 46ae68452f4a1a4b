"""PII detection and redaction for a DataFrame of documents, in a single scan with no shuffle."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from shelfcast.llm.batches import map_rows, whole_text
from shelfcast.llm.pii.formats import Span
from shelfcast.llm.pii.model import SpanModel


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as [EMAIL]. Overlapping spans share the first span's placeholder."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def with_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` array of (``kind``, ``start``, ``end``, ``probability``) structs, empty for null text.

    The email, ip, card and phone kinds are matched by format and have probability 1. The model adds account,
    contact, device, identity and secret. Spans are sorted by kind in that order, then by start offset in code points.
    """
    schema = "array<struct<kind: string, start: long, end: long, probability: double>>"
    return docs.withColumn("spans", map_rows(lambda: model.find, schema, whole_text()))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the spans in ``text`` by placeholders. Null texts, clean ones and other columns stay as they are."""

    def redact(text: str) -> str | None:
        return redact_spans(text, spans) if (spans := model.find(text)) else None

    return docs.withColumn(
        "text", coalesce(map_rows(lambda: redact, "string", whole_text()), "text")
    )
