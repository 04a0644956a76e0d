"""Text helpers for place names and for lists of column names."""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in order; empty if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def _normalise_nfd(names: pa.Array) -> pa.Array:
    return pc.utf8_normalize(names, "NFD")


def normalise_name(name: Column) -> Column:
    """Strip accents, lowercase and normalise whitespace so that spelling variants compare equal.

    Only the Unicode decomposition runs outside the JVM, because Spark has no built-in for it. The
    Vietnamese đ is a distinct letter that does not decompose, so it is mapped explicitly.
    """
    unaccented = F.regexp_replace(
        F.arrow_udf(_normalise_nfd, StringType())(name), r"\p{M}", ""
    )
    return F.trim(
        F.regexp_replace(F.translate(F.lower(unaccented), "đ", "d"), r"(?U)\s+", " ")
    )
