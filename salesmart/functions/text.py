"""String helpers for handling blank and unknown values and normalising names."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName, as_column
from salesmart.schemas import UNKNOWN

_SPACE_AND_CONTROLS = "".join(map(chr, range(ord(" ") + 1)))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or only spaces. Tabs don't count as spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def fill_blank(text: ColumnOrName, placeholder: str = UNKNOWN) -> Column:
    """Replace blank strings with the placeholder. Other values are unchanged, including any padding."""
    return F.when(F.trim(text) != "", as_column(text)).otherwise(placeholder)


def all_known(*columns: ColumnOrName) -> Column:
    """Build a filter predicate for rows in which none of the columns is null or the ``UNKNOWN`` placeholder."""
    return reduce(and_, (as_column(column) != UNKNOWN for column in columns))


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces and control characters, returning null if the result is empty."""
    return empty_to_null(F.btrim(text, F.lit(_SPACE_AND_CONTROLS)))


def normalise_name(name: ColumnOrName) -> Column:
    """Normalise a name for matching: trim, lowercase and collapse repeated spaces. Return null if blank."""
    return empty_to_null(F.regexp_replace(F.lower(F.trim(name)), " {2,}", " "))
