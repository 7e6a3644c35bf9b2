"""Column expressions for delimited text: split a record into fields, unquote, map null tokens,
and encode values for writing.

A field may be wrapped in the qualifier; inside it delimiters and line breaks are literal and a
doubled qualifier stands for one. Elsewhere the qualifier is literal. All work stays in JVM
expressions (``regexp_extract_all``, ``transform``), so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts read as null after unquoting, exact case.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "None", "<NA>", "#N/A"]

DEFAULT_DIALECT = (",", '"')


def _rx(ch: str) -> str:
    """Escape one character for a Java regex, inside or outside a character class."""
    return ch if ch.isalnum() else "\\" + ch


def field_pattern(delimiter: str, qualifier: str) -> str:
    """Regex whose successive matches over ``delimiter + record`` are the record's raw fields."""
    d, q = _rx(delimiter), _rx(qualifier)
    return f"{d}({q}(?:[^{q}]++|{q}{q})*+{q}(?={d}|\\z)|[^{d}]*+)"


def quoted_pattern(qualifier: str) -> str:
    q = _rx(qualifier)
    return f"(?s)\\A{q}(?:[^{q}]++|{q}{q})*+{q}\\z"


def _pick(delimiter: Column, qualifier: Column, dialects: Iterable[tuple[str, str]], make) -> Column:
    """CASE over the known dialects returning the literal ``make(d, q)``."""
    expr = None
    for d, q in sorted(set(dialects)):
        cond = (delimiter == F.lit(d)) & (qualifier == F.lit(q))
        expr = F.when(cond, F.lit(make(d, q))) if expr is None else expr.when(cond, F.lit(make(d, q)))
    return expr if expr is not None else F.lit(None).cast("string")


def split_record(text: Column, delimiter: Column, qualifier: Column, dialects: Iterable[tuple[str, str]]) -> Column:
    """Split and unquote a record in its row's dialect; ``dialects`` lists every dialect in use.

    The row's pattern is one of a few literal strings; the regex node recompiles only when the
    dialect changes between consecutive rows, which happens at object boundaries. A row whose
    dialect is not listed gives null.
    """
    field_rx = _pick(delimiter, qualifier, dialects, field_pattern)
    quoting = F.contains(text, qualifier)
    raw = F.regexp_extract_all(F.concat(delimiter, text), field_rx, F.lit(1))
    plain = F.split(text, _pick(delimiter, qualifier, dialects, lambda d, _: _rx(d)), -1)
    doubled = F.concat(qualifier, qualifier)

    def unquote(f: Column) -> Column:
        inner = f.substr(F.lit(2), F.length(f) - 2)
        # Wrapped in the qualifier with every inner qualifier doubled: exactly a quoted field.
        quoted = (
            (F.length(f) >= 2)
            & f.startswith(qualifier)
            & f.endswith(qualifier)
            & ~F.contains(F.replace(inner, doubled, F.lit("")), qualifier)
        )
        return F.when(quoted, F.replace(inner, doubled, qualifier)).otherwise(f)

    # Most records hold no qualifier, and every delimiter in them separates fields.
    return F.when(quoting, F.transform(raw, unquote)).otherwise(plain)


def field_count(text: Column, delimiter: Column, qualifier: Column, dialects: Iterable[tuple[str, str]]) -> Column:
    """Number of fields of a record under the quoting rules, without unquoting them."""
    field_rx = _pick(delimiter, qualifier, dialects, field_pattern)
    n = F.size(F.regexp_extract_all(F.concat(delimiter, text), field_rx, F.lit(1)))
    delimiters = (F.octet_length(text) - F.octet_length(F.replace(text, delimiter, F.lit("")))) / F.octet_length(delimiter)
    known = field_rx.isNotNull()
    return F.when(F.contains(text, qualifier), n).when(known, delimiters.cast("int") + 1)


def null_token_to_null(value: Column) -> Column:
    """A field, or null if it equals a null token."""
    return F.when(value.isin(NULL_TOKENS), F.lit(None)).otherwise(value)


def null_tokens_to_null(values: Column) -> Column:
    """Map every field equal to a null token to null."""
    return F.transform(values, null_token_to_null)


def written_as_read(text: Column, fields: Column, qualifier: Column) -> Column:
    """Whether a record with these ``fields`` is written as it was read, in the same dialect: nothing in it is quoted,
    unquoted or null (an empty field is written as such)."""
    special = F.contains(text, qualifier) | F.contains(text, F.lit("\n")) | F.contains(text, F.lit("\r"))
    return ~(special | F.arrays_overlap(fields, F.array(*[F.lit(t) for t in NULL_TOKENS if t])))


def pad(values: Column, width: Column) -> Column:
    """Short records padded with nulls to ``width`` fields (records are never longer in a file
    that parses)."""
    missing = F.greatest(width - F.size(values), F.lit(0))
    return F.concat(values, F.array_repeat(F.lit(None).cast("string"), missing))


def encode_field(value: Column, delimiter: Column, qualifier: Column) -> Column:
    """A value as written: null is empty; quoted, inner qualifiers doubled, iff it holds the
    delimiter, the qualifier, a line feed or a carriage return."""
    needs = (
        F.contains(value, delimiter)
        | F.contains(value, qualifier)
        | F.contains(value, F.lit("\n"))
        | F.contains(value, F.lit("\r"))
    )
    quoted = F.concat(qualifier, F.replace(value, qualifier, F.concat(qualifier, qualifier)), qualifier)
    return F.when(value.isNull(), F.lit("")).when(needs, quoted).otherwise(value)


def _needs_no_quotes(values: Column, delimiter: Column, qualifier: Column) -> Column:
    """Whether no value holds a character that has it quoted; looked up in all values at once."""
    together = F.array_join(values, "")
    return ~(F.contains(together, delimiter) | F.contains(together, qualifier) | F.contains(together, F.lit("\n")) | F.contains(together, F.lit("\r")))


def encode_record(values: Column, delimiter: Column, qualifier: Column) -> Column:
    """Join encoded values with the delimiter."""
    encoded = F.call_function("array_join", F.transform(values, lambda v: encode_field(v, delimiter, qualifier)), delimiter)
    return F.when(_needs_no_quotes(values, delimiter, qualifier), F.call_function("array_join", values, delimiter, F.lit(""))).otherwise(encoded)


def encoded_bytes(values: Column, delimiter: Column, qualifier: Column) -> Column:
    """UTF-8 byte length of the encoded values alone, without delimiters or line end."""
    encoded = F.aggregate(
        values,
        F.lit(0).cast("bigint"),
        lambda acc, v: acc + F.octet_length(encode_field(v, delimiter, qualifier)).cast("bigint"),
    )
    return F.when(_needs_no_quotes(values, delimiter, qualifier), F.octet_length(F.array_join(values, "")).cast("bigint")).otherwise(encoded)


def line_bytes(value_bytes: Column, columns: Column, delimiter: Column) -> Column:
    """Bytes of one written line: its values, ``columns - 1`` delimiters and a line feed."""
    return value_bytes + (columns - 1) * F.octet_length(delimiter) + 1
