"""Redaction of text spans. Offsets are zero-based code point indices, and ends are exclusive."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    length,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from vitalmart.llm.expressions import fixed_width_substring, to_fixed_width, let


def redact(
    text: Column, starts: Column, ends: Column, mask: str = "[REDACTED]"
) -> Column:
    """Replace each span in the text with ``mask``, merging overlapping or adjacent spans.

    Spans may be in any order. Text that is null or has no spans is returned unchanged.
    """
    # With both arrays sorted, no span covers the gap between the i-th end and the next start.
    gaps = zip_with(
        array_prepend(sort_array(ends).cast("array<int>"), 0),
        array_append(sort_array(starts).cast("array<int>"), length(text)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )

    def apply_mask(encoded_text: Column, gaps: Column) -> Column:
        retained_gaps = F.filter(
            gaps,
            lambda gap, i: (i == 0) | (i == size(gaps) - 1) | (gap.start < gap.end),
        )
        segments = transform(
            retained_gaps,
            lambda gap: fixed_width_substring(encoded_text, gap.start, gap.end),
        )
        return array_join(segments, mask)

    redacted = let(
        to_fixed_width(text),
        lambda encoded: let(gaps, lambda bound_gaps: apply_mask(encoded, bound_gaps)),
    )
    return when(size(starts) > 0, redacted).otherwise(text)
