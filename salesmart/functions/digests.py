"""Compact hashes of wide rows, for steps that only need to compare rows for equality."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import ColumnTypes, quoted


def row_hash(schema: ColumnTypes) -> Column:
    """Compute the 32-byte SHA-256 hash of the schema's string, numeric and date columns.

    Rows hash equally if grouping by those columns would put them together: nulls equal nulls, and -0.0 equals 0.0.
    """
    hash_inputs = []
    for col_name, data_type in schema.items():
        value = F.col(quoted(col_name))
        # Adding zero normalises -0.0 to 0.0.
        text = (value + 0.0 if data_type == "double" else value).cast("string")
        # The length prefix keeps field boundaries unambiguous and distinguishes null from an empty string.
        hash_inputs += [
            F.coalesce(F.octet_length(text), F.lit(-1)).cast("string"),
            text,
        ]
    return F.unhex(F.sha2(F.concat_ws(",", *hash_inputs), 256))
