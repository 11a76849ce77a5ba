"""Column expressions that parse CSV lines into typed values.

`from_csv` requires a fixed column order and accepts unclosed quotes, so it can neither map columns
by each file's header nor distinguish malformed lines from those with missing fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType

# Field values parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Matches a comma and the next field. Possessive quantifiers avoid stack overflow on long fields.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_DECIMAL_NUMBER = r"^[+-]?(?:\d+\.?\d*|\.\d+)\z"
_INTEGER_NUMBER = r"^[+-]?\d+(?:\.0*)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quote is unclosed."""
    prefixed_line = F.concat(F.lit(","), line)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        prefixed_line.rlike(rf"^(?:{_FIELD})*+\z"),
        F.regexp_extract_all(prefixed_line, F.lit(_FIELD)),
    )


def has_odd_quotes(line: Column) -> Column:
    """Check whether a line contains an odd number of quotes."""
    unquoted = F.replace(line, F.lit('"'))
    return line.contains('"') & (
        (F.octet_length(line) - F.octet_length(unquoted)) % 2 == 1
    )


def closes_quote(line: Column) -> Column:
    """Check whether a line appears to close a quoted value opened on an earlier line."""
    return has_odd_quotes(line) & line.rlike(r'^(?:[^"]++|"")*+"(?:,|\z)')


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_header(line: Column) -> Column:
    """Parse column names from a header line, ignoring any leading byte-order mark."""
    fields = split_fields(F.regexp_replace(line, "^\ufeff", ""))
    return F.coalesce(F.transform(fields, unquote), F.array())


def cast_field(text: Column, dtype: DataType) -> Column:
    """Cast field text to `dtype`. Null tokens and invalid numbers become null."""
    if isinstance(dtype, IntegerType):
        return F.when(
            text.rlike(_INTEGER_NUMBER), F.substring_index(text, ".", 1)
        ).try_cast(dtype)
    if isinstance(dtype, DecimalType):
        return F.when(text.rlike(_DECIMAL_NUMBER), text).try_cast(dtype)
    return F.when(~text.isin(*NULL_TOKENS), text)
