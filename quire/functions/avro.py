"""Avro record schemas and the binary encoding of single datums.

Encoding is built from SQL expressions, so it runs in the JVM: a string is its UTF-8 byte length
as a zigzag variable-length integer followed by the bytes; an int is zigzag variable-length; a
union writes its branch index first (value branch 0, null branch 1).

Decoding a datum means walking variable-length fields one after another, which SQL cannot
express; ``decode_datums`` does it with numpy, a field at a time for a whole Arrow batch.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.shipping import ship_by_value

ship_by_value(__name__)

NAMESPACE = "demo.records"

# Record schemas. A union lists the value branch first and null second.
USER_FIELDS = [("name", "string"), ("favorite_number", ["int", "null"]), ("favorite_color", ["string", "null"])]
STRING_PAIR_FIELDS = [("left", "string"), ("right", "string")]
WEATHER_RECORD_FIELDS = [("year", "int"), ("temperature", "int"), ("stationID", "string")]

RECORDS = {
    f"{NAMESPACE}.User": USER_FIELDS,
    f"{NAMESPACE}.StringPair": STRING_PAIR_FIELDS,
    f"{NAMESPACE}.WeatherRecord": WEATHER_RECORD_FIELDS,
}


def schema_json(name: str, fields) -> str:
    """Avro schema JSON for a flat record."""
    return json.dumps({"type": "record", "name": name, "namespace": NAMESPACE, "fields": [{"name": n, "type": t} for n, t in fields]})


USER_SCHEMA = schema_json("User", USER_FIELDS)
STRING_PAIR_SCHEMA = schema_json("StringPair", STRING_PAIR_FIELDS)
WEATHER_RECORD_SCHEMA = schema_json("WeatherRecord", WEATHER_RECORD_FIELDS)


# --- encoding (JVM side) ------------------------------------------------------------------------

def varint(n) -> Column:
    """Variable-length encoding of a non-negative bigint: 7 bits per byte, low group first."""
    n = F.col(n) if isinstance(n, str) else n
    parts = []
    for i in range(10):
        group = F.shiftright(n, 7 * i).bitwiseAND(F.lit(0x7F))
        more = F.when(F.shiftright(n, 7 * (i + 1)) > 0, F.lit(0x80)).otherwise(F.lit(0))
        byte = F.lpad(F.hex(group.bitwiseOR(more)), 2, "0")
        parts.append(byte if i == 0 else F.when(F.shiftright(n, 7 * i) > 0, byte).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def zigzag(n) -> Column:
    """Zigzag mapping of a signed 64-bit value: 0, -1, 1, -2 ... to 0, 1, 2, 3 ..."""
    n = (F.col(n) if isinstance(n, str) else n).cast("bigint")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def encode_string(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    raw = F.encode(c, "UTF-8")
    return F.concat(varint(F.octet_length(raw).cast("bigint") * 2), raw)


def encode_int(c) -> Column:
    return varint(zigzag(c))


def encode_field(c, avro_type) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(avro_type, list):
        value_type = avro_type[0]
        return F.when(col.isNull(), F.unhex(F.lit("02"))) \
            .otherwise(F.concat(F.unhex(F.lit("00")), encode_field(col, value_type)))
    if avro_type == "string":
        return encode_string(col)
    if avro_type == "int":
        return encode_int(col)
    raise ValueError(f"unsupported Avro type {avro_type!r}")


def encode_record(fields, columns: dict | None = None) -> Column:
    """Binary datum of a flat record: the fields' encodings in schema order."""
    columns = columns or {}
    return F.concat(*[encode_field(columns.get(n, n), t) for n, t in fields])


# --- schema resolution ----------------------------------------------------------------------------

# What a written type may be read as, and the SQL names of the types.
PROMOTIONS = {"int": ("int", "long", "float", "double"), "string": ("string", "bytes")}
SQL_TYPES = {"int": "int", "long": "bigint", "float": "float", "double": "double", "string": "string", "bytes": "binary"}


def _branches(avro_type) -> list[str]:
    return avro_type if isinstance(avro_type, list) else [avro_type]


def resolve_fields(written, wanted: list[dict], values) -> dict[str, Column]:
    """Columns for the fields of a newer record schema, from the values of an older one's fields.

    ``written`` lists the older fields as (name, type) and ``values`` maps their names to columns.
    ``wanted`` has the newer fields as in a schema's JSON: ``name``, ``type``, and perhaps ``aliases``
    and ``default``. A field is found by its name, else by an alias, and takes its default if it was
    never written. Numbers are widened; fields that are not wanted are left out. Schemas that don't
    resolve raise ValueError, and so does a field that may be null but is wanted without null.
    """
    older = dict(written)
    columns = {}
    for field in wanted:
        kinds = [kind for kind in _branches(field["type"]) if kind != "null"]
        source = next((name for name in (field["name"], *field.get("aliases", ())) if name in older), None)
        if source is None:
            if "default" not in field:
                raise ValueError(f"field {field['name']!r} was never written and has no default")
            columns[field["name"]] = F.lit(field["default"]).cast(SQL_TYPES[kinds[0]])
            continue
        if "null" in _branches(older[source]) and "null" not in _branches(field["type"]):
            raise ValueError(f"field {source!r} may be null, but {field['name']!r} may not")
        kind = next(kind for kind in _branches(older[source]) if kind != "null")
        target = next((k for k in PROMOTIONS[kind] if k in kinds), None)
        if target is None:
            raise ValueError(f"field {source!r} of type {kind!r} cannot be read as {field['type']!r}")
        columns[field["name"]] = values[source].cast(SQL_TYPES[target])
    return columns


# --- decoding (whole Arrow batches) --------------------------------------------------------------

class Datums:
    """Payloads that are read side by side: each field is read from all of them before the next one."""

    def __init__(self, payloads: pa.Array):
        payloads = pc.fill_null(payloads.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(payloads.buffers()[1], np.int64)[payloads.offset:payloads.offset + len(payloads) + 1]
        self.data = np.frombuffer(payloads.buffers()[2] or b"", np.uint8)
        self.at, self.end = offsets[:-1].copy(), offsets[1:]
        self.intact = np.ones(len(payloads), bool)

    def integers(self, rows: np.ndarray, bits: int = 64) -> np.ndarray:
        """Read a zigzag variable-length integer from each of the given payloads; others have 0."""
        value = np.zeros(len(self.at), np.uint64)
        more = rows[self.intact[rows]]
        for shift in range(0, 70, 7):
            short = self.at[more] >= self.end[more]
            self.intact[more[short]] = False
            more = more[~short]
            byte = self.data[self.at[more]]
            value[more] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            self.at[more] += 1
            if shift == 63:  # one bit of the tenth byte is left
                self.intact[more[byte > 1]] = False
            more = more[byte >= 0x80]
            if not len(more):
                break
        signed = (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)
        self.intact &= (signed >= -(1 << bits - 1)) & (signed <= (1 << bits - 1) - 1)
        return signed

    def strings(self, rows: np.ndarray) -> pa.Array:
        """Read a string from each of the given payloads; others have an empty one."""
        length = self.integers(rows)
        self.intact &= (length >= 0) & (length <= self.end - self.at)
        length = np.where(self.intact, length, 0)
        offsets = np.concatenate([[0], np.cumsum(length)])
        data = self.data[np.arange(offsets[-1]) + np.repeat(self.at - offsets[:-1], length)]
        self.at += length
        raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:  # some payload holds bytes that aren't UTF-8
            texts = [value.decode("utf-8", "replace") for value in raw.to_pylist()]
            self.intact &= np.array([text.encode() == value for text, value in zip(texts, raw.to_pylist())])
            return pa.array(texts, pa.string())

    def field(self, avro_type) -> pa.Array:
        """Read the next field of every payload."""
        rows = np.arange(len(self.at))
        absent = np.zeros(len(rows), bool)
        if isinstance(avro_type, list):  # the value branch first and null second
            branch = self.integers(rows)
            self.intact &= (branch == 0) | (branch == 1)
            absent = branch != 0
            rows, avro_type = np.flatnonzero(~absent), avro_type[0]
        values = self.strings(rows) if avro_type == "string" else pa.array(self.integers(rows, 32).astype(np.int32))
        return pc.if_else(pa.array(absent), pa.scalar(None, values.type), values)


def decode_records(payloads: pa.Array, fields) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Which payloads hold exactly one record of the given fields, and the fields' values."""
    datums = Datums(payloads)
    values = {name: datums.field(avro_type) for name, avro_type in fields}
    return datums.intact & (datums.at == datums.end), values


STATUSES = ("ok", "corrupt", "tombstone", "unknown_schema")
# Fields of a decoded payload: the union of all known records' fields.
DECODED_FIELDS = [(name, kind[0] if isinstance(kind, list) else kind) for fields in RECORDS.values() for name, kind in fields]
DECODED_TYPE = T.StructType([T.StructField("status", T.StringType())] + [
    T.StructField(name, T.IntegerType() if kind == "int" else T.StringType()) for name, kind in DECODED_FIELDS])


def decode_batch(schema_names: pa.Array, payloads: pa.Array) -> tuple[pa.Array, dict[str, pa.Array]]:
    """The status of each payload, and every field's values, null where a payload doesn't have it."""
    status = np.where(payloads.is_null().to_numpy(zero_copy_only=False), 2, 3)
    columns = {}
    for schema, fields in RECORDS.items():
        named = pc.fill_null(pc.equal(schema_names, schema), False).to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(named & (status != 2))
        intact, values = decode_records(payloads.take(pa.array(rows)), fields)
        status[rows] = np.where(intact, 0, 1)
        place = np.full(len(payloads), -1)
        place[rows[intact]] = np.flatnonzero(intact)
        columns |= {name: column.take(pa.array(place, mask=place < 0)) for name, column in values.items()}
    return pa.array(STATUSES).take(pa.array(status)), columns


@F.arrow_udf(DECODED_TYPE)
def decode_datums(schema_names: pa.Array, payloads: pa.Array) -> pa.Array:
    """Decode each payload by its schema name: status is ok, corrupt, tombstone or unknown_schema."""
    status, columns = decode_batch(schema_names, payloads)
    return pa.StructArray.from_arrays([status, *columns.values()], names=["status", *columns])


# For results that are filtered by status: declared nondeterministic, so that Spark decodes once, not once more for the filter.
decode_datums_once = F.arrow_udf(decode_datums.func, DECODED_TYPE).asNondeterministic()


@F.arrow_udf(T.StringType())
def datum_status(schema_names: pa.Array, payloads: pa.Array) -> pa.Array:
    """The status that ``decode_datums`` gives each payload, without its fields."""
    return decode_batch(schema_names, payloads)[0]
