"""Strict parsing of individual CSV records.

``from_csv`` accepts stray quotes, padded numbers and short dates, so corrupt records can be
restored with incorrect values. These expressions return null in all of those cases.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substr,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DateType, LongType, StringType

# A field and its trailing comma. Possessive quantifiers prevent backtracking on long fields.
_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+),'

# Required text format for each data type.
_TYPE_PATTERNS = {
    LongType(): r"-?[0-9]+",
    DateType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    BooleanType(): r"(?i:true|false)",
}


def split_record(record_col: str, num_fields: int) -> Column:
    """Split a record into fields, preserving quotes.

    Returns null unless the record has exactly ``num_fields`` well-formed fields.
    """
    text = concat(record_col, lit(","))
    is_well_formed = text.rlike(rf"\A(?:{_FIELD}){{{num_fields}}}\z")
    return when(is_well_formed, regexp_extract_all(text, lit(_FIELD), 1))


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field. Empty fields become null, even if quoted."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def try_cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null if it is malformed or out of range."""
    if data_type == StringType():
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
