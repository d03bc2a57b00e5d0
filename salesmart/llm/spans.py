"""Text spans as array columns, implemented with Spark built-in functions and no shuffle.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code points, and the end is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark skips subexpression elimination in array functions."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def span(kind: Column, match: Column) -> Column:
    return F.struct(
        kind.alias("kind"), match.start.alias("start"), match.end.alias("end")
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches. The pattern must not match the empty string.

    Each match is a struct of ``value``, ``start``, ``end`` and the adjacent unmatched text ``before`` and ``after`` it.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda left, right: left + right),
            lambda end, index: F.struct(
                values[index].alias("value"),
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: array_if(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: build_matches(values, gaps)),
        ),
    )


def array_if(condition: Column, items: Column) -> Column:
    """Return ``items`` if the condition is true, otherwise an empty array without evaluating ``items``."""
    return F.when(condition, items).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. The stride doubles in each pass, so n values take O(n log n) steps."""
    strides = F.expr(f"array({', '.join(str(2**power) for power in range(31))})")
    return let(
        values,
        lambda items: F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(items)),
            items,
            lambda totals, stride: F.transform(
                totals,
                lambda total, i: F.when(
                    i >= stride, combine(totals[i - stride], total)
                ).otherwise(total),
            ),
        ),
    )


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset, preserving the input order of ties."""
    keyed = F.transform(
        spans, lambda item, index: F.struct(item.start, index, item.alias("span"))
    )
    return F.transform(F.sort_array(keyed), lambda entry: entry.span)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda item: F.concat_ws(":", item.kind, item.start, item.end)
        ),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[kind]``. Overlapping spans are merged and take the first span's kind."""

    def build_redacted_text(
        chars: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def redact_segment(item: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), item.kind, F.lit("]"))
            return F.when(
                item.start >= max_ends[index],
                F.concat(slice_text(max_ends[index], item.start), placeholder),
            )

        trailing_text = slice_text(F.array_max(max_ends), F.size(chars))
        return F.concat(
            F.array_join(F.transform(sorted_spans, redact_segment), ""), trailing_text
        )

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(F.array_prepend(sorted_spans.end, 0), F.greatest)
        # Use a character array for random access; slicing a string rescans it from the start every time.
        return let(
            F.split(text, ""),
            lambda chars: let(
                max_ends, lambda ends: build_redacted_text(chars, sorted_spans, ends)
            ),
        )

    return F.when(
        F.size(spans) > 0, let(sort_by_start(spans), redact_sorted_spans)
    ).otherwise(text)
