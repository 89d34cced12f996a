"""Splitting landing CSV lines into fields and converting them to staging types.

Two dialects exist.  ``plain`` splits on every comma and keeps quote marks as
text.  ``quoted`` lets a field wholly enclosed in double quotes contain
commas; a doubled quote inside it stands for one quote and the enclosing
quotes are dropped.  Fields bind to the staging schema by position.

Conversion rules: an empty field or ``\\N`` is NULL; integers must be whole
numbers; decimals round half away from zero to the column's scale; booleans
take 1/0, true/false, t/f, yes/no, y/n in any case; dates are yyyy-MM-dd or
M/d/yyyy.  A field that is not NULL and does not convert makes the line bad.
Everything is a built-in expression, so parsing runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted date layouts, tried in order.
DATE_FORMATS = ["yyyy-MM-dd", "M/d/yyyy"]
NULL_TOKENS = ["", "\\N"]

# A field wholly enclosed in quotes, where a doubled quote stands for one.  Any other
# field is plain text, in which quotes mean nothing.
_ENCLOSED = r'"(?:[^"]++|"")*+"'
# A field after its comma.
_QUOTED_FIELD = f",({_ENCLOSED}(?=,|$)|[^,]*+)"
# A record of a whole file, in which enclosed fields may hold line breaks.
_FILE_FIELD = rf"(?:{_ENCLOSED}(?=,|\r*(?:\n|\z))|[^,\n]*+)"
_FILE_RECORD = rf"({_FILE_FIELD}(?:,{_FILE_FIELD})*+\r*+)(?:\n|\z)"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r+$", "")


def strip_carriage_returns(line: Column) -> Column:
    return F.regexp_replace(line, "\r+$", "")


def whole_records(content: Column) -> Column:
    """The records of a whole ``quoted`` file, header included, as an array."""
    return F.regexp_extract_all(content, F.lit(_FILE_RECORD), F.lit(1))


def split_fields(line: Column, dialect: str, keep_empty: bool = False) -> Column:
    """The line's fields as an array of strings (raw, before NULL handling).

    With ``keep_empty``, missing fields are NULL already, and an enclosed empty one is empty text.
    """
    if dialect == "plain":
        return F.split(line, ",", -1)
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_QUOTED_FIELD), F.lit(1))

    def unquote(field: Column) -> Column:
        enclosed = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
        inner = field.substr(F.lit(2), F.length(field) - 2)
        bare = F.when(~_is_null_token(field), field) if keep_empty else field
        return F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(bare)

    return F.transform(parts, unquote)


def _is_null_token(raw: Column) -> Column:
    return raw.isin(*NULL_TOKENS)


def convert_field(raw: Column, dtype: T.DataType, keep_empty: bool = False) -> Column:
    """The typed value of one raw field (NULL for a NULL token or a failed conversion)."""
    value = raw if keep_empty else F.when(~_is_null_token(raw), raw)
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.DateType):
        return F.coalesce(*[F.try_to_date(value, fmt) for fmt in DATE_FORMATS])
    return value.try_cast(dtype)


def field_is_bad(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    return raw.isNotNull() & ~_is_null_token(raw) & convert_field(raw, dtype).isNull()


def typed_columns(fields: Column, schema: T.StructType, keep_empty: bool = False) -> list[Column]:
    return [convert_field(F.get(fields, i), f.dataType, keep_empty).alias(f.name)
            for i, f in enumerate(schema.fields)]


def line_reason(fields: Column, schema: T.StructType) -> Column:
    """NULL for a good line, 'FIELD_COUNT', or 'BAD_VALUE:<first bad column>'."""
    reason = F.when(F.size(fields) != len(schema.fields), F.lit("FIELD_COUNT"))
    for i, f in enumerate(schema.fields):
        reason = reason.when(field_is_bad(F.get(fields, i), f.dataType),
                             F.lit(f"BAD_VALUE:{f.name}"))
    return reason
