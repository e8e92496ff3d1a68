"""Serialize each row to a single string to reduce shuffle size."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftledger.functions.text import replace

_SEPARATOR, _ESCAPE = "\x00", "\x01"
_ESCAPED_SEPARATOR = "\x01\x01"
_ESCAPED_ESCAPE = "\x01\x02"
_NULL = "\x01\x03"


def serialize_row(schema: StructType) -> Column:
    """Losslessly serialize the string and integer columns of `schema` into a single string.

    Serialized rows sort lexicographically by column, with nulls in the first column sorting last.
    """

    def encode_field(name: str) -> Column:
        text = F.col(name).cast("string")
        escaped = replace(
            replace(text, _ESCAPE, _ESCAPED_ESCAPE), _SEPARATOR, _ESCAPED_SEPARATOR
        )
        needs_escaping = text.contains(_SEPARATOR) | text.contains(_ESCAPE)
        return F.coalesce(F.when(needs_escaping, escaped), text, F.lit(_NULL))

    nulls_last_prefix = F.when(F.col(schema.names[0]).isNull(), "1").otherwise("")
    return F.concat_ws(_SEPARATOR, nulls_last_prefix, *map(encode_field, schema.names))


def deserialize_row(serialized: Column, schema: StructType) -> list[Column]:
    """Restore the typed columns from a string produced by `serialize_row`."""

    def decode_field(cell: Column) -> Column:
        unescaped = replace(
            replace(cell, _ESCAPED_SEPARATOR, _SEPARATOR), _ESCAPED_ESCAPE, _ESCAPE
        )
        return F.when(~cell.contains(_ESCAPE), cell).when(cell != _NULL, unescaped)

    cells = F.split(serialized, _SEPARATOR)
    return [
        decode_field(cells[i]).cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema, start=1)
    ]
