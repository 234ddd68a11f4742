"""Strict parsers for raw string columns. Invalid values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType

from boletim.functions import literal, quoted
from boletim.layout import TRUTHY_VALUES

# A cast alone would also accept "NaN", "1d" and "0x1p3", and throws internally on every bad value.
_NUMBER_PATTERN = (
    r"^\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+$"
)
# Fast path: nearly all values have this form, which is quicker to match and cannot overflow.
_PLAIN_NUMBER_PATTERN = r"^[0-9]{1,9}+\.?+[0-9]{0,30}+$"
_INTEGER_PATTERN = r"^\s*+[+-]?+[0-9]++\s*+$"


def parse_finite_double(name: str) -> Column:
    """Parse a decimal string as a double, ignoring outer whitespace. Decimal commas, NaN and overflow give null."""
    column = quoted(name)
    cast_sql = f"try_cast({quoted(name)} AS double)"
    return F.expr(f"""
        CASE WHEN {column} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {cast_sql}
             WHEN {column} RLIKE r'{_NUMBER_PATTERN}' AND abs({cast_sql}) < double('inf') THEN {cast_sql} END
        """)


def parse_integer(name: str, sql_type: str = "int") -> Column:
    """Parse optionally signed digits as an ``int`` or ``bigint``, ignoring outer whitespace."""
    return F.expr(
        f"CASE WHEN {quoted(name)} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({quoted(name)} AS {sql_type}) END"
    )


def parse_as(name: str, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType):
        return parse_finite_double(name)
    if isinstance(data_type, IntegerType | LongType):
        return parse_integer(name, data_type.simpleString())
    return F.expr(f"try_cast({quoted(name)} AS {data_type.simpleString()})")


def parse_yes_flag(name: str) -> Column:
    """Return 1 for an exact match in ``TRUTHY_VALUES`` and 0 for anything else, including null."""
    return F.expr(
        f"if(string({quoted(name)}) IN ({', '.join(map(literal, TRUTHY_VALUES))}), 1, 0)"
    )


def split_fields(name: str, separator: Column) -> Column:
    """Split a CSV record into an array of fields. ``separator`` must be a single non-alphanumeric character.

    Spark's CSV reader requires the same separator and header for all files. Here both may vary
    by row. Quotes inside quoted fields are escaped by doubling, and whitespace is not trimmed.
    """
    line = F.col(name)
    escaped_separator = F.concat(F.lit("\\"), separator)
    field_pattern = F.format_string(
        r'\G%1$s("(?:[^"]++|"")*+(?:"[^%1$s]*+)?|[^%1$s]*+)', escaped_separator
    )
    quoted_pattern = r'(?s)^"((?:[^"]++|"")*+)"?(.*)'

    def unquote(field: Column) -> Column:
        content, trailing = (
            F.regexp_extract(field, quoted_pattern, group) for group in (1, 2)
        )
        unescaped = F.concat(F.replace(content, F.lit('""'), F.lit('"')), trailing)
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(separator, line), field_pattern, 1), unquote
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(
        F.split(line, escaped_separator)
    )
