"""Framed Avro messages as Spark column expressions.

A message value is one magic byte ``00``, the writer's schema id as four
big-endian bytes, then the Avro binary body of one flat record.  In the body a
string is its UTF-8 byte length as a zig-zag varint followed by the bytes, an int or long
is a zig-zag varint, a double eight little-endian bytes, and a nullable field is
led by the branch of its union.

Encoding is written with built-in column functions (shifts, ``hex``,
``unhex``, ``concat`` on binary), so it runs inside whole-stage codegen on the
executors.  Decoding needs a loop over variable-length fields, which column
expressions can only spell out as a chain that grows with every field; it
runs instead as an Arrow-batched ``mapInArrow`` step that reads all messages
of a batch in lock-step with numpy.  Neither direction needs the spark-avro
package.  Records must be flat.  Messages of several schemas can stand side by
side: each is read with the schema it was written with, and its fields are
taken over by name (``decode_versions``).
"""

from __future__ import annotations

import json
import struct
import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-record reader below runs in Python workers.  Pickling this module's
# functions by value ships them with the task, so executors need no copy of
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5
# Longest varints Avro allows: 10 bytes for a long (string lengths), 5 for an int.
_LONG_VARINT_BYTES = 10
_INT_VARINT_BYTES = 5
# Types of the fields of a record, and the bytes and layout of those of fixed width.
KINDS = ("string", "bytes", "int", "long", "boolean", "float", "double")
_FIXED = {"boolean": (1, "?"), "float": (4, "<f4"), "double": (8, "<f8")}
# Widest varint the encoder writes for a string length: 35 bits, far beyond
# any message size.
_LENGTH_VARINT_BYTES = 5


# --------------------------------------------------------------------------
# Encoding
# --------------------------------------------------------------------------


def header(schema_id: int) -> Column:
    """The 5-byte frame header for ``schema_id``."""
    return F.lit(bytearray(MAGIC_BYTE + int(schema_id).to_bytes(4, "big", signed=True)))


def _zigzag(n: Column) -> Column:
    """Zig-zag map of a signed long onto a non-negative one: 0,-1,1,-2 -> 0,1,2,3."""
    n = n.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def _byte(b: Column) -> Column:
    return F.unhex(F.lpad(F.hex(b), 2, "0"))


def _varint_length(z: Column, max_bytes: int) -> Column:
    """Number of 7-bit groups needed for the non-negative long ``z``."""
    n = F.lit(1)
    for i in range(1, max_bytes):
        n = n + F.when(F.shiftrightunsigned(z, 7 * i) > 0, 1).otherwise(0)
    return n


def _varint_bytes(z: Column, n: Column, max_bytes: int) -> Column:
    """The ``n`` varint bytes of ``z``, low group first.

    Values below 128 (most readings and string lengths) take a one-byte path;
    longer ones are packed big-endian into one long and hex-converted once.
    """
    packed = F.lit(0).cast("long")
    for i in range(max_bytes):
        group = F.shiftrightunsigned(z, 7 * i).bitwiseAND(0x7F)
        byte = group + F.when(n > i + 1, 0x80).otherwise(0)
        weight = F.pow(F.lit(256.0), n - (i + 1)).cast("long")
        packed = packed + F.when(n > i, byte * weight).otherwise(0)
    general = F.unhex(F.lpad(F.hex(packed), n * 2, "0"))
    return F.when(z < 0x80, _byte(z)).otherwise(general)


def encode_record(
    df: DataFrame, record: T.StructType, schema_id: int, name: str = "value"
) -> DataFrame:
    """Adds ``name``: the framed Avro message of the record built from the
    same-named columns.  Null when any field is null, since the schemas declare
    every field required.

    The encoding is staged as separate projections (zig-zag values, byte
    counts, varint bytes, then one concatenation) so that each step refers to
    the one before by column and the generated code stays small.
    """
    tmp = "__avro_enc"
    zs, raws, widths = [], [], []
    for i, field in enumerate(record.fields):
        kind = _avro_kind(field)
        if kind == "string":
            raw = F.col(field.name).cast("binary")
            raws.append(raw.alias(f"{tmp}_raw{i}"))
            zs.append(_zigzag(F.octet_length(raw)).alias(f"{tmp}_z{i}"))
            widths.append(_LENGTH_VARINT_BYTES)
        else:
            raws.append(None)
            zs.append(_zigzag(F.col(field.name)).alias(f"{tmp}_z{i}"))
            widths.append(_INT_VARINT_BYTES)
    staged = df.select("*", *[r for r in raws if r is not None], *zs)
    staged = staged.select(
        "*",
        *[
            _varint_length(F.col(f"{tmp}_z{i}"), widths[i]).alias(f"{tmp}_n{i}")
            for i in range(len(widths))
        ],
    )
    staged = staged.select(
        "*",
        *[
            _varint_bytes(F.col(f"{tmp}_z{i}"), F.col(f"{tmp}_n{i}"), widths[i]).alias(f"{tmp}_v{i}")
            for i in range(len(widths))
        ],
    )
    parts = [header(schema_id)]
    for i, raw in enumerate(raws):
        parts.append(F.col(f"{tmp}_v{i}"))
        if raw is not None:
            parts.append(F.col(f"{tmp}_raw{i}"))
    temporary = [c for c in staged.columns if c.startswith(tmp)]
    return staged.select("*", F.concat(*parts).alias(name)).drop(*temporary)


# --------------------------------------------------------------------------
# Decoding
# --------------------------------------------------------------------------


def frame_schema_id(value: Column) -> Column:
    """Schema id from bytes 2-5 of a framed value, as a signed 32-bit int."""
    unsigned = F.conv(F.hex(F.substr(value, F.lit(2), F.lit(4))), 16, 10).cast("long")
    return F.when(unsigned >= 1 << 31, unsigned - (1 << 32)).otherwise(unsigned).cast("int")


def has_magic(value: Column) -> Column:
    return F.substr(value, F.lit(1), F.lit(1)) == F.lit(bytearray(MAGIC_BYTE))


def _read_varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int | None, int]:
    """(raw value, next position) of the varint at ``pos``; None if cut short or too long."""
    result = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            return None, pos
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << (7 * i)
        if b < 0x80:
            return result, pos
    return None, pos


def decode_body(buf: bytes, kinds: tuple[str, ...], start: int = HEADER_BYTES) -> tuple[list, bool]:
    """Field values of one Avro body in ``buf[start:]`` and whether it held exactly one record.

    ``kinds`` lists the field types in schema order: a name of ``KINDS``, or
    two of them with a comma for a union with ``null``.  Strings must be valid
    UTF-8; ints keep Java's 32-bit wrap-around.
    """
    values: list = []
    pos = start
    for kind in kinds:
        if "," in kind:
            branch, pos = _read_varint(buf, pos, _INT_VARINT_BYTES)
            if branch not in (0, 2):
                return values, False
            kind = kind.split(",")[branch >> 1]
        if kind == "null":
            values.append(None)
        elif kind in ("string", "bytes"):
            raw, pos = _read_varint(buf, pos, _LONG_VARINT_BYTES)
            if raw is None:
                return values, False
            length = (raw >> 1) ^ -(raw & 1)
            end = pos + length
            if length < 0 or end > len(buf):
                return values, False
            try:
                values.append(buf[pos:end].decode("utf-8") if kind == "string" else buf[pos:end])
            except UnicodeDecodeError:
                return values, False
            pos = end
        elif kind in ("int", "long"):
            raw, pos = _read_varint(buf, pos, _INT_VARINT_BYTES if kind == "int" else _LONG_VARINT_BYTES)
            if raw is None:
                return values, False
            low = raw & (0xFFFFFFFF if kind == "int" else 0xFFFFFFFFFFFFFFFF)
            values.append((low >> 1) ^ -(low & 1))
        else:
            width, layout = _FIXED[kind]
            if pos + width > len(buf) or kind == "boolean" and buf[pos] > 1:
                return values, False
            values.append(struct.unpack_from({"<f4": "<f", "<f8": "<d"}.get(layout, layout), buf, pos)[0])
            pos += width
    return values, pos == len(buf)


def _avro_kind(field: T.StructField) -> str:
    if isinstance(field.dataType, T.StringType):
        return "string"
    if isinstance(field.dataType, T.IntegerType):
        return "int"
    raise TypeError(f"unsupported Avro field type for {field.name}: {field.dataType}")


class _Bodies:
    """All messages of an Arrow binary array, read field by field in lock-step."""

    def __init__(self, values, start: int):
        import numpy as np
        import pyarrow as pa

        n = len(values)
        offset_type = np.int64 if pa.types.is_large_binary(values.type) else np.int32
        _, offsets_buf, data_buf = values.buffers()
        offsets = np.frombuffer(offsets_buf, dtype=offset_type)[values.offset : values.offset + n + 1]
        data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
        self.data = np.concatenate([data, np.zeros(_LONG_VARINT_BYTES + 1, np.uint8)])
        begin, self.end = offsets[:-1].astype(np.int64), offsets[1:].astype(np.int64)
        self.ok = ~np.asarray(values.is_null().to_numpy(zero_copy_only=False)) & (self.end - begin >= start)
        self.pos = begin + start

    def varint(self, here, max_bytes: int):
        """The raw varint of every message in ``here``; 0 for the others, which stay where they are."""
        import numpy as np

        raw, size = np.zeros(len(self.pos), np.uint64), np.zeros(len(self.pos), np.int64)
        done = ~here
        for k in range(max_bytes):
            at = self.pos + k
            active = self.ok & ~done & (at < self.end)
            b = self.data[np.where(active, at, len(self.data) - 1)].astype(np.uint64)
            raw |= np.where(active, (b & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
            finished = active & (b < 0x80)
            size[finished] = k + 1
            done |= finished
        self.ok &= done
        self.pos = self.pos + size
        return raw

    def field(self, kind: str):
        """The next field of every message as an Arrow array; null where it is null or damaged."""
        import numpy as np
        import pyarrow as pa

        here = np.ones(len(self.pos), bool)
        if "," in kind:
            branch = self.varint(here, _INT_VARINT_BYTES)
            self.ok &= (branch == 0) | (branch == 2)
            kinds = kind.split(",")
            here = branch == 2 * kinds.index(next(k for k in kinds if k != "null"))
            kind = next(k for k in kinds if k != "null")
        if kind in ("string", "bytes"):
            return self._text(here, kind)
        if kind in ("int", "long"):
            raw = self.varint(here, _INT_VARINT_BYTES if kind == "int" else _LONG_VARINT_BYTES)
            low = raw & np.uint64(0xFFFFFFFF) if kind == "int" else raw
            number = (low >> np.uint64(1)).astype(np.int64) ^ -(low & np.uint64(1)).astype(np.int64)
            return pa.array(number.astype(np.int32 if kind == "int" else np.int64), mask=~(self.ok & here))
        width, layout = _FIXED[kind]
        self.ok &= ~here | (self.pos + width <= self.end)
        at = np.where(self.ok & here, self.pos, len(self.data) - width)
        flat = np.ascontiguousarray(self.data[at[:, None] + np.arange(width)])
        if kind == "boolean":
            self.ok &= flat[:, 0] <= 1
        self.pos = self.pos + np.where(here, width, 0)
        return pa.array(flat.view(np.dtype(layout))[:, 0], mask=~(self.ok & here))

    def _text(self, here, kind: str):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        raw = self.varint(here, _LONG_VARINT_BYTES)
        length = (raw >> np.uint64(1)).astype(np.int64) ^ -(raw & np.uint64(1)).astype(np.int64)
        self.ok &= (length >= 0) & (length <= self.end - self.pos)
        length = np.where(self.ok, length, 0)
        offsets = np.zeros(len(length) + 1, np.int64)
        np.cumsum(length, out=offsets[1:])
        gather = np.repeat(self.pos - offsets[:-1], length) + np.arange(offsets[-1])
        array = pa.LargeStringArray if kind == "string" else pa.LargeBinaryArray
        text = array.from_buffers(len(length), pa.py_buffer(offsets), pa.py_buffer(self.data[gather].tobytes()))
        if kind == "string":
            try:
                text.validate(full=True)
            except pa.ArrowInvalid:
                for i in np.nonzero(self.ok)[0]:
                    try:
                        self.data[self.pos[i] : self.pos[i] + length[i]].tobytes().decode("utf-8")
                    except UnicodeDecodeError:
                        self.ok[i] = False
        self.pos = self.pos + length
        return pc.if_else(pa.array(self.ok & here), text, pa.nulls(len(length), text.type))


def decode_bodies(values, kinds: tuple[str, ...], start: int = HEADER_BYTES):
    """Decode a whole Arrow binary array of framed messages at once.

    Returns (one Arrow array per field, numpy bool array ``ok``); fields are
    null where ``ok`` is false.  Every message is read field by field in
    lock-step with numpy: a varint is at most ten byte reads over the whole
    batch, and each string column is one gather from the batch's data buffer.
    The result equals ``decode_body`` applied to each message.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    bodies = _Bodies(values, start)
    columns = [bodies.field(kind) for kind in kinds]
    ok = bodies.ok & (bodies.pos == bodies.end)
    good, types = pa.array(ok), {"string": pa.string(), "bytes": pa.binary()}
    arrays = []
    for kind, column in zip(kinds, columns):
        # A column may hold damaged text until the rows that failed later are blanked.
        column = pc.if_else(good, column, pa.nulls(len(values), column.type))
        arrays.append(column.cast(types.get(kind.replace("null", "").strip(","), column.type)))
    return arrays, ok


def decode_record(
    df: DataFrame,
    value_col: str,
    record: T.StructType,
    ok_col: str = "body_ok",
    start: int = HEADER_BYTES,
) -> DataFrame:
    """Decode the Avro body of ``value_col`` (from byte offset ``start``) into one column per field.

    Adds the record's fields and ``ok_col``, which is true when the body holds
    exactly one record of ``record``: every varint well formed, no negative
    length, every string valid UTF-8, and no bytes cut short or left over.
    When it is false the field columns are null.

    Decoding runs in ``mapInArrow``: each task decodes whole Arrow batches of
    its partition with numpy (``decode_bodies``), and the rows never leave the
    executor.
    """
    import pyarrow as pa

    kinds = tuple(_avro_kind(f) for f in record.fields)
    names = record.names
    kept = [f for f in df.schema.fields if f.name not in names]
    out_schema = T.StructType(
        kept + list(record.fields) + [T.StructField(ok_col, T.BooleanType(), False)]
    )

    def decode_batches(batches):
        for batch in batches:
            fields, ok = decode_bodies(batch.column(value_col), kinds, start)
            arrays = [batch.column(f.name) for f in kept] + fields + [pa.array(ok, type=pa.bool_())]
            yield pa.RecordBatch.from_arrays(arrays, names=out_schema.names)

    return df.mapInArrow(decode_batches, out_schema)


# --------------------------------------------------------------------------
# Several schemas side by side
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class WriterSchema:
    """A registered schema: names, kinds and defaults of its fields, in the order they are written."""

    names: tuple[str, ...]
    kinds: tuple[str, ...]
    defaults: dict[str, object]

    @classmethod
    def parse(cls, text: str) -> WriterSchema | None:
        """The schema that ``text`` (JSON) declares, or None if it is not a flat record."""
        schema = json.loads(text)
        fields = schema.get("fields", []) if isinstance(schema, dict) and schema.get("type") == "record" else None
        if fields is None:
            return None
        kinds = [",".join(f["type"]) if _is_optional(f["type"]) else _plain_type(f["type"]) for f in fields]
        if not all(kind and set(kind.split(",")) <= {"null", *KINDS} for kind in kinds):
            return None
        defaults = {f["name"]: f["default"] for f in fields if "default" in f}
        return cls(tuple(f["name"] for f in fields), tuple(kinds), defaults)


def _plain_type(kind) -> str | None:
    """The name of a primitive type, written as such or as ``{"type": name}``."""
    kind = kind.get("type") if isinstance(kind, dict) and "logicalType" not in kind else kind
    return kind if isinstance(kind, str) else None


def _is_optional(kind) -> bool:
    return isinstance(kind, list) and len(kind) == 2 and "null" in kind and all(isinstance(k, str) for k in kind)


def decode_versions(
    df: DataFrame,
    value_col: str,
    id_col: str,
    writers: dict[int, WriterSchema],
    record: T.StructType,
    defaults: dict[str, object],
    ok_col: str = "body_ok",
) -> DataFrame:
    """Decode each message of ``value_col`` with the schema of ``writers`` that ``id_col`` names.

    Adds the fields of ``record`` and ``ok_col``, as ``decode_record`` does.  A
    column takes the field of its name; where the writer had no such field it
    takes the value in ``defaults``, or null.  Fields without a column are
    read over.  Messages of an id without a writer are not ok.

    A batch is taken apart by schema id, each part is decoded in lock-step, and
    the parts are put back in their order.
    """
    import numpy as np
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    kept = [f for f in df.schema.fields if f.name not in record.names]
    out_schema = T.StructType(kept + list(record.fields) + [T.StructField(ok_col, T.BooleanType(), False)])
    types = [to_arrow_schema(T.StructType([f])).field(0).type for f in record.fields]

    def columns_of(values, writer: WriterSchema):
        fields, ok = decode_bodies(values, writer.kinds)
        by_name = dict(zip(writer.names, fields))
        columns = []
        for field, kind in zip(record.fields, types):
            if field.name in by_name:
                columns.append(by_name[field.name].cast(kind))
            else:
                usual = pa.array([defaults.get(field.name)], kind)
                columns.append(usual.take(pa.array(np.zeros(len(values), np.int64), mask=~ok)))
        return columns, ok

    def decode_batches(batches):
        for batch in batches:
            ids = batch.column(id_col).to_numpy(zero_copy_only=False)
            parts, order = [], []
            for number, writer in writers.items():
                rows = np.flatnonzero(ids == number)
                if len(rows):
                    parts.append(columns_of(batch.column(value_col).take(pa.array(rows)), writer))
                    order.append(rows)
            rest = np.flatnonzero(~np.isin(ids, list(writers)))
            parts.append(([pa.nulls(len(rest), kind) for kind in types], np.zeros(len(rest), bool)))
            back = pa.array(np.argsort(np.concatenate([*order, rest])))
            fields = [pa.concat_arrays([columns[i] for columns, _ in parts]).take(back) for i in range(len(types))]
            ok = pa.array(np.concatenate([ok for _, ok in parts])).take(back)
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + fields + [ok], names=out_schema.names)

    return df.mapInArrow(decode_batches, out_schema)
