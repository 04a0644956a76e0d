"""Vectorised Avro encoding and decoding of flat records with string, numeric and boolean fields.

Spark's ``from_avro`` needs an extra package and reads every row with one schema, whereas a topic
can mix schema versions. This codec processes one field at a time across a whole Arrow batch, so no
Python code runs per message.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BinaryType, StructType

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
}
_WHOLE = ("int", "long")
_REAL = ("float", "double")

# Matches well-formed UTF-8 byte sequences, as defined in RFC 3629.
_UTF8_PATTERN = (
    r"\A(?:[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]"
    r"|(?:\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]|\xed[\x80-\x9f])[\x80-\xbf]"
    r"|(?:\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf]{2})*\z"
)


class Field(NamedTuple):
    """One field of a flat Avro record schema.

    A nullable field is a union of null and its type; ``null_branch`` is the union index of null.
    """

    name: str
    type: str
    default: str | bool | int | float | None = None
    null_branch: int | None = None

    def reads(self, writer_field: "Field") -> bool:
        """Return whether ``writer_field`` has the same name and a compatible type.

        All numeric conversions are allowed except floating point to integer.
        """
        source_types = (
            _WHOLE + _REAL
            if self.type in _REAL
            else _WHOLE if self.type in _WHOLE else ()
        )
        return writer_field.name == self.name and writer_field.type in (
            self.type,
            *source_types,
        )


def record_type(fields: Sequence[Field]) -> StructType:
    """Return the Spark schema of a record with ``fields``."""
    return from_arrow_type(_arrow_record_type(fields))


def _arrow_record_type(fields: Sequence[Field]) -> pa.DataType:
    return pa.struct([(field.name, ARROW_TYPES[field.type]) for field in fields])


def to_avro_body(fields: Sequence[Field]) -> Column:
    """Encode the columns named by ``fields`` as Avro. Required fields must not be null."""

    def encode(*columns: pa.Array) -> pa.Array:
        parts = [part for pair in zip(fields, columns) for part in _encode_field(*pair)]
        return pc.binary_join_element_wise(*parts, b"")

    typed_columns = (F.col(field.name).cast(field.type) for field in fields)
    return F.arrow_udf(encode, BinaryType())(*typed_columns)


def from_avro_body(
    body: Column,
    schema_id: Column,
    writer_schemas: Mapping[int, Sequence[Field]],
    reader_schema: Sequence[Field],
) -> Column:
    """Decode ``body`` into a ``reader_schema`` struct, or null if it is truncated or invalid.

    Each body is decoded with the writer schema for its ``schema_id``. Fields are matched by name,
    and those missing from the writer schema take the reader's default. Trailing bytes are ignored.
    A record is also invalid if an integer overflows its field or a required field is null.
    """

    def decode(bodies: pa.Array, schema_ids: pa.Array) -> pa.Array:
        schema_ids = schema_ids.fill_null(-1).to_numpy()
        chunks = [pa.nulls(1, _arrow_record_type(reader_schema))]
        take_indices = np.zeros(len(schema_ids), np.int64)
        for writer_id in writer_schemas.keys() & np.unique(schema_ids).tolist():
            row_indices = np.flatnonzero(schema_ids == writer_id)
            take_indices[row_indices] = sum(map(len, chunks)) + np.arange(
                len(row_indices)
            )
            chunks.append(
                _decode_records(
                    bodies.take(row_indices), writer_schemas[writer_id], reader_schema
                )
            )
        return pa.concat_arrays(chunks).take(take_indices)

    # Mark the UDF nondeterministic, or a filter on the result would decode every body twice.
    return F.arrow_udf(decode, record_type(reader_schema)).asNondeterministic()(
        body, schema_id
    )


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _varints(values: pa.Array) -> pa.Array:
    signed = values.to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(0, values.type.bit_width, 7, dtype=np.uint64)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    septets = np.where(shifted > 0x7F, shifted | 0x80, shifted)
    return _build_binary_array(
        septets[byte_mask].astype(np.uint8), byte_mask.sum(axis=1)
    )


def _encode_field(field: Field, values: pa.Array) -> list[pa.Array]:
    if field.null_branch is None:
        if values.null_count:
            raise ValueError(f"cannot encode a record without {field.name}")
        return _encode_values(field.type, values)
    is_present = values.is_valid()
    placeholder = pa.scalar(0).cast(values.type)
    branches = pc.if_else(is_present, 1 - field.null_branch, field.null_branch)
    parts = _encode_values(field.type, values.fill_null(placeholder))
    return [_varints(branches), *(pc.if_else(is_present, part, b"") for part in parts)]


def _encode_values(avro_type: str, values: pa.Array) -> list[pa.Array]:
    if avro_type == "string":
        return [_varints(pc.binary_length(values)), values.cast(pa.binary())]
    if avro_type in _WHOLE:
        return [_varints(values)]
    fixed_values = values.to_numpy(zero_copy_only=False)
    return [
        _build_binary_array(
            fixed_values, np.full(len(fixed_values), fixed_values.itemsize)
        )
    ]


class _BatchReader:
    """A decoder that tracks a read offset and a validity flag for each body in a batch."""

    def __init__(self, bodies: pa.Array):
        _, offsets, data = bodies.cast(pa.large_binary()).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(bodies) + 1)
        # Pad the buffer so that reads past the end of the last body stay in bounds.
        self.data = np.concatenate(
            [np.frombuffer(data, np.uint8), np.zeros(16, np.uint8)]
        )
        self.at, self.end = bounds[:-1], bounds[1:]
        self.sound = np.ones(len(bodies), bool)

    def _advance(self, size: np.ndarray | int) -> None:
        self.sound &= self.at + size <= self.end
        self.at = np.where(self.sound, self.at + size, self.at)

    def _varints(self, bits: int, is_present: np.ndarray | bool = True) -> np.ndarray:
        byte = self.data[self.at] * is_present
        zigzag = (byte & 0x7F).astype(np.uint64)
        size = np.ones(len(byte), np.int64)
        pending_rows = np.flatnonzero(byte > 0x7F)
        for index in range(1, 10):
            if not len(pending_rows):
                break
            byte = self.data[self.at[pending_rows] + index]
            zigzag[pending_rows] |= (byte & 0x7F).astype(np.uint64) << 7 * index
            size[pending_rows] += 1
            # The tenth byte of a 64-bit varint can hold only one bit.
            pending_rows = pending_rows[byte > (0x7F if index < 9 else 1)]
        self.sound[pending_rows] = False
        self.sound &= zigzag <= 2**bits - 1
        self._advance(size * is_present)
        return ((zigzag >> 1) ^ -(zigzag & 1)).astype(f"int{bits}")

    def _fixed(self, dtype: str, is_present: np.ndarray | bool) -> np.ndarray:
        width = np.dtype(dtype).itemsize
        values = self.data[self.at[:, None] + np.arange(width)].view(dtype).ravel()
        self._advance(width * is_present)
        return values

    def _strings(self, is_present: np.ndarray | bool) -> pa.Array:
        size = self._varints(32, is_present)
        self.sound &= size >= 0
        start = self.at
        self._advance(size)
        # Interleave the start and end offsets, so the even-indexed slices are the strings.
        bounds = np.column_stack([start, self.at]).ravel()
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        slices = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        raw_strings = slices.take(np.arange(0, len(bounds), 2))
        try:
            return raw_strings.cast(pa.string())
        except pa.ArrowInvalid:
            is_valid_utf8 = pc.match_substring_regex(raw_strings, _UTF8_PATTERN)
            self.sound &= is_valid_utf8.to_numpy(zero_copy_only=False)
            return pc.if_else(is_valid_utf8, raw_strings, None).cast(pa.string())

    def _values(self, avro_type: str, is_present: np.ndarray | bool) -> pa.Array:
        """Read the next value from each body, consuming no bytes where ``is_present`` is false."""
        if avro_type == "string":
            return self._strings(is_present)
        if avro_type == "boolean":
            return pa.array(self._fixed("u1", is_present) == 1)
        bits = ARROW_TYPES[avro_type].bit_width
        if avro_type in _WHOLE:
            return pa.array(self._varints(bits, is_present))
        return pa.array(self._fixed(f"<f{bits // 8}", is_present))

    def read(self, field: Field) -> pa.Array:
        if field.null_branch is None:
            return self._values(field.type, True)
        branches = self._varints(32)
        self.sound &= (branches == 0) | (branches == 1)
        is_present = branches != field.null_branch
        return pc.if_else(is_present, self._values(field.type, is_present), None)

    def convert(self, values: pa.Array, reader_field: Field) -> pa.Array:
        """Cast ``values`` to the type of ``reader_field``.

        Records are marked invalid on integer overflow or a null in a required field.
        """
        converted = values.cast(ARROW_TYPES[reader_field.type], safe=False)
        if reader_field.type in _WHOLE and converted.type != values.type:
            self.sound &= np.asarray(pc.equal(converted, values).fill_null(True))
        if reader_field.null_branch is None and values.null_count:
            self.sound &= np.asarray(values.is_valid())
        return converted


def _decode_records(
    bodies: pa.Array, writer_schema: Sequence[Field], reader_schema: Sequence[Field]
) -> pa.Array:
    batch_reader = _BatchReader(bodies)
    decoded_fields = [(field, batch_reader.read(field)) for field in writer_schema]

    def resolve_field(reader_field: Field) -> pa.Array:
        for writer_field, values in decoded_fields:
            if reader_field.reads(writer_field):
                return batch_reader.convert(values, reader_field)
        return pa.repeat(
            pa.scalar(reader_field.default, ARROW_TYPES[reader_field.type]), len(bodies)
        )

    columns = [resolve_field(field) for field in reader_schema]
    names = [field.name for field in reader_schema]
    return pa.StructArray.from_arrays(
        columns, names, mask=pa.array(~batch_reader.sound)
    )
