"""Column expressions for parsing CSV records stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"),
        F.replace(content, F.lit('""'), F.lit('"')),
    ).otherwise(field)


def split_csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into an array of fields. Fields with malformed quoting are left unchanged.

    ``from_csv`` needs the number of fields in advance and can't tell an empty field from a missing one.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return F.when(
        F.contains(record, F.lit('"')), F.transform(raw_fields, _unquote)
    ).otherwise(F.split(record, ","))


def strip_byte_order_mark(record: ColumnOrName) -> Column:
    return F.regexp_replace(record, "^\ufeff", "")
