"""Column expressions for the German CSV dialect: semicolons, decimal commas and cp1252."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

SEPARATOR = ";"
_CHARS_TO_QUOTE = ';"\r\n'

# A quote opens a quoted section only at the start of a field. An unterminated section extends to
# the end of the record.
_QUOTED_SECTION = r'"(?:[^"]++|"")*+"?'
_FIELD = rf";((?:{_QUOTED_SECTION})?+[^;]*+)"
# Matches a quoted field up to the next escaped quote, or through the closing quote and any suffix.
_UNQUOTE_PATTERN = r'(?s)(?:\A"|\G)([^"]*+)(?:"(")|"?(.*))'

_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(?:,[0-9]+)?\z"

# The characters cp1252 defines in 0x80-0x9F, the only range where it differs from Latin-1.
_CP1252_EXTRA_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
_CP1252_EXTRA_AS_LATIN1 = _CP1252_EXTRA_CHARS.encode("cp1252").decode("latin-1")
_OUTSIDE_CP1252 = rf"[^\x00-\x7F\xA0-\xFF{_CP1252_EXTRA_CHARS}]"


def field_values(record: Column) -> Column:
    """Split a CSV record into unquoted field values. Empty fields become empty strings."""

    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, _UNQUOTE_PATTERN, "$1$2$3")
        return when(field.startswith('"'), unquoted).otherwise(field)

    fields = regexp_extract_all(concat(lit(SEPARATOR), record), lit(_FIELD), 1)
    simple_split = split(record, SEPARATOR)
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        simple_split
    )


def parse_number(text: Column, dtype: NumericType) -> Column:
    """Parse a number, rounding half up. Spaces, thousands separators or invalid input give null."""
    if isinstance(dtype, IntegralType):
        return when(text.rlike(_INTEGER), text.try_cast(dtype))
    return when(text.rlike(_DECIMAL), replace(text, lit(","), lit(".")).try_cast(dtype))


def format_value(value: Column, dtype: DataType) -> Column:
    """Format a value as a string. Decimals keep their full scale and use a decimal comma."""
    if isinstance(dtype, FractionalType):
        return replace(value.cast("string"), lit("."), lit(","))
    return value.cast("string")


def format_record(schema: StructType) -> Column:
    """Format the `schema` columns as a CSV record with no newline. Nulls become empty fields."""
    fields = []
    for column in schema:
        text = format_value(col(column.name), column.dataType)
        if isinstance(column.dataType, StringType):
            escaped = replace(text, lit('"'), lit('""'))
            quoted = concat(lit('"'), escaped, lit('"'))
            needs_quotes = reduce(or_, map(text.contains, _CHARS_TO_QUOTE))
            text = when(needs_quotes, quoted).otherwise(text)
        fields.append(coalesce(text, lit("")))
    return concat_ws(SEPARATOR, *fields)


def outside_cp1252(*texts: Column | str) -> Column:
    """Check whether any of the columns contains a character that cp1252 cannot encode."""
    return _contains_non_ascii_chars(concat_ws("", *texts), _OUTSIDE_CP1252)


def cp1252_as_latin1(text: Column) -> Column:
    """Remap text so that writing it as Latin-1 produces cp1252 bytes. Fail on unencodable text.

    Spark's CSV source accepts cp1252 only under a session-wide legacy setting, and then silently
    replaces unencodable characters with question marks.
    """
    error = raise_error(concat(lit("text outside cp1252: "), text))
    recoded = translate(text, _CP1252_EXTRA_CHARS, _CP1252_EXTRA_AS_LATIN1)
    validated = when(outside_cp1252(text), error).otherwise(recoded)
    return when(_contains_non_ascii_chars(text, r"[^\x00-\xFF]"), validated).otherwise(
        text
    )


def latin1_as_cp1252(text: Column) -> Column:
    """Restore cp1252 text that was decoded as Latin-1."""
    recoded = translate(text, _CP1252_EXTRA_AS_LATIN1, _CP1252_EXTRA_CHARS)
    return when(_contains_non_ascii_chars(text, r"[\x80-\x9F]"), recoded).otherwise(
        text
    )


def _contains_non_ascii_chars(text: Column, pattern: str) -> Column:
    """Check for non-ASCII characters matching `pattern`, skipping the regex for pure ASCII text."""
    return (octet_length(text) > length(text)) & text.rlike(pattern)
