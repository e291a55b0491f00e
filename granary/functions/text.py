"""Text column functions: lower-casing and a generic length.

Both are built-in expressions, so they run in generated JVM code with no
Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def lower_text(col: Column) -> Column:
    """Lower-case under Unicode rules; NULL stays NULL."""
    return F.lower(col)


def string_length(df: DataFrame, *columns: str, utf16: bool = False) -> Column:
    """Length of one column's string form, 0 for NULL (and for the empty string).

    Counts Unicode code points, or UTF-16 code units with ``utf16`` (a
    character outside the basic plane then counts 2). Exactly one column of a
    primitive type is accepted: lists, maps and structs are rejected, as is
    any other number of arguments.
    """
    if len(columns) != 1:
        raise TypeError(f"string_length takes exactly one column, got {len(columns)}")
    name = columns[0]
    dtype = df.schema[name].dataType
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        raise TypeError(f"string_length accepts only primitive columns; {name} is {dtype.simpleString()}")
    text = F.col(name).cast("string")
    n = F.floor(F.octet_length(F.encode(text, "UTF-16BE")) / 2) if utf16 else F.length(text)
    return F.coalesce(n, F.lit(0)).cast("int")
