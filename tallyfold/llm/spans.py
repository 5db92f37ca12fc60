"""Extract, filter, format and redact the text spans found by a scanner."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.columns import ColumnOrName

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A half-open range of code points, ``[start, end)``. Only some scanners set ``score``."""

    kind: str
    start: int
    end: int
    score: float | None = None


def scan_spans(text: ColumnOrName, scanner: Callable[[str], Iterable[Span]]) -> Column:
    """Return the spans ``scanner`` finds in each full text. Null is treated as an empty string."""

    @F.arrow_udf(_SPANS_SCHEMA)
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(scanner(text.as_py() or "")) for text in texts], _SPANS_ARROW_TYPE
        )

    return scan_texts(text)


def filter_spans_by_kind(spans: ColumnOrName, *kinds: str) -> Column:
    """Keep only the spans of the given kinds, preserving span order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listed(spans: ColumnOrName) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end``."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def redact_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Replace each span with ``<KIND>``, merging overlapping spans. Null text stays null."""

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return redact_texts(text, spans)


def _redact_text(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
