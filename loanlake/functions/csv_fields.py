"""Column expressions for splitting CSV lines and parsing their fields.

Spark's CSV reader assumes one column order for all files and does not expose a record's source
line. Input files differ in layout and rejected records must be traceable, so lines are read as
text and split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

# Possessive quantifiers prevent a regex stack overflow on long fields.
_COMMA_AND_FIELD = r',((?:"(?:[^"]++|"")*+"?)?+[^,]*+)'

# After the opening quote, match text up to an escaped quote, or up to the closing quote
# plus any trailing text.
_QUOTED_PIECE = r'(?s)(?:^"|\G(?!^))([^"]*+)(?:"(")|"?(.*))'

_INTEGER = r"^ *[+-]?[0-9]++ *\z"
_DOUBLE = r"^ *(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN) *\z"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted field values.

    A quoted field extends to its closing quote, or to the end of the line if unterminated.
    Quotes inside it are escaped by doubling. Lines without quotes take a much faster path.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), 1
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def field_at(fields_col: str, index_col: str) -> Column:
    """Return ``fields_col[index_col]`` (0-based), or null if the field is missing or empty."""
    return F.expr(f"nullif(get({fields_col}, {index_col}), '')")


def parse_as(column: str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for malformed or out-of-range values.

    Numbers may be padded with spaces. ``27.0`` is not a valid integer, and ``11.5%`` is not a
    valid number. The regex is checked first because failed casts are slow.
    """
    column_ref = identifier(column)
    cast_sql = f"try_cast({column_ref} AS {data_type.simpleString()})"
    if isinstance(data_type, IntegralType):
        return F.expr(f"if({column_ref} RLIKE r'{_INTEGER}', {cast_sql}, NULL)")
    if isinstance(data_type, DoubleType):
        double_sql = f"if({column_ref} RLIKE r'{_DOUBLE}', {cast_sql}, NULL)"
        return F.expr(f"if(abs({double_sql}) = double('infinity'), NULL, {double_sql})")
    return F.expr(cast_sql)


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def _unquote(field: Column) -> Column:
    return (
        F.when(~field.startswith('"'), field)
        .when(F.locate('"', field, 2) == F.length(field), F.replace(field, F.lit('"')))
        .otherwise(F.regexp_replace(field, _QUOTED_PIECE, "$1$2$3"))
    )
