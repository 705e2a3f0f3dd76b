"""A plain Avro reader, one value at a time, to check the library's encoder, decoder and files with."""

from __future__ import annotations

import json


class Corrupt(Exception):
    pass


def read_long(buf: bytes, pos: int, limit_bits: int = 64) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise Corrupt("ends early")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift >= 70:
            raise Corrupt("varint too long")
    value = (acc >> 1) ^ -(acc & 1)
    bound = 1 << (limit_bits - 1)
    if not -bound <= value < bound:
        raise Corrupt("integer out of range")
    return value, pos


def read_value(buf: bytes, pos: int, avro_type):
    if isinstance(avro_type, list):
        branch, pos = read_long(buf, pos)
        if branch < 0 or branch >= len(avro_type):
            raise Corrupt("bad union index")
        return read_value(buf, pos, avro_type[branch])
    if avro_type == "null":
        return None, pos
    if avro_type == "int":
        return read_long(buf, pos, 32)
    if avro_type in ("string", "bytes"):
        length, pos = read_long(buf, pos)
        if length < 0:
            raise Corrupt("negative length")
        end = pos + length
        if end > len(buf):
            raise Corrupt("ends early")
        raw = bytes(buf[pos:end])
        if avro_type == "bytes":
            return raw, end
        try:
            return raw.decode("utf-8"), end
        except UnicodeDecodeError as exc:
            raise Corrupt("invalid UTF-8") from exc
    raise Corrupt(f"unsupported type {avro_type}")


def decode_one(payload, fields) -> tuple[str, dict]:
    """Status and field values of one datum: 'ok' only if the bytes hold exactly one record."""
    values = {}
    pos = 0
    try:
        for name, avro_type in fields:
            values[name], pos = read_value(payload, pos, avro_type)
    except Corrupt:
        return "corrupt", {}
    if pos != len(payload):
        return "corrupt", {}
    return "ok", values


def read_container_schema(path: str) -> dict:
    """The writer schema stored in an Avro container file's header."""
    with open(path, "rb") as handle:
        head = handle.read()
    if head[:4] != b"Obj\x01":
        raise ValueError(f"{path} is not an Avro container file")
    pos = 4
    meta = {}
    while True:
        count, pos = read_long(head, pos)
        if count == 0:
            break
        if count < 0:
            _, pos = read_long(head, pos)
            count = -count
        for _ in range(count):
            key, pos = read_value(head, pos, "string")
            value, pos = read_value(head, pos, "bytes")
            meta[key] = value
    return json.loads(meta["avro.schema"].decode("utf-8"))
