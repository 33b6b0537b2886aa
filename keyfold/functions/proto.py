"""The visit-log protobuf message: encoding as expressions, decoding per Arrow batch.

Message (proto2)::

    message request {
      required string requestId = 1;
      optional visitTime visitTimeRange = 2;
    }
    message visitTime {
      optional int64 startTime = 1;
      optional int64 endTIme = 2;
    }

Encoding follows the wire format directly with built-in expressions, so it
runs inside whole-stage code generation: each present field is its tag byte
and value, fields in field-number order, int64 as the varint of its 64-bit
two's complement (ten bytes for negatives), nested messages and strings
length-delimited.  Decoding uses the ``protobuf`` package inside
``mapInArrow``, with message classes built on the workers from descriptor
bytes; ``requestId`` is decoded as bytes there and turned into text with
U+FFFD replacements, so invalid UTF-8 never fails a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST = "request"
TIME_RANGE = "visitTime"


def _varint_length(v: Column) -> Column:
    """Bytes in the varint of a bigint read as unsigned 64-bit (1 to 10)."""
    n = F.lit(1)
    for k in range(1, 9):
        n = n + F.when(v >= F.lit(1 << (7 * k)), F.lit(1)).otherwise(F.lit(0))
    return F.when(v < 0, F.lit(10)).otherwise(n)


def _with_varint(df: DataFrame, src: str, out: str, tag_hex: str) -> DataFrame:
    """Adds ``out``: tag byte plus the varint of column ``src`` (empty when ``src`` is NULL)."""
    v = F.col(src)
    n = F.col(f"{out}_n")
    sized = df.withColumn(f"{out}_n", _varint_length(v))
    hexes = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda k: F.lpad(
            F.hex(
                F.call_function("shiftrightunsigned", v, k * 7).bitwiseAND(F.lit(127))
                + F.when(k < n - 1, F.lit(128)).otherwise(F.lit(0))
            ),
            2,
            "0",
        ),
    )
    encoded = F.concat(F.unhex(F.lit(tag_hex)), F.unhex(F.array_join(hexes, "")))
    return sized.withColumn(out, F.when(v.isNotNull(), encoded).otherwise(_empty())).drop(f"{out}_n")


def _empty() -> Column:
    return F.unhex(F.lit(""))


def with_request_bytes(df: DataFrame, request_id: str, time_range: str, out: str = "payload") -> DataFrame:
    """Adds the wire bytes of a ``request`` message; NULL when ``request_id`` is NULL."""
    rng = F.col(time_range)
    step = df.withColumns(
        {
            "_pb_s": rng.getField("start_time"),
            "_pb_e": rng.getField("end_time"),
            "_pb_rid": F.encode(F.col(request_id), "UTF-8"),
        }
    )
    step = _with_varint(step, "_pb_s", "_pb_sv", "08")
    step = _with_varint(step, "_pb_e", "_pb_ev", "10")
    step = step.withColumns(
        {
            "_pb_inner": F.concat(F.col("_pb_sv"), F.col("_pb_ev")),
            "_pb_rlen": F.octet_length(F.col("_pb_rid")).cast("bigint"),
        }
    )
    step = step.withColumn("_pb_ilen", F.octet_length(F.col("_pb_inner")).cast("bigint"))
    step = _with_varint(step, "_pb_rlen", "_pb_rhead", "0a")
    step = _with_varint(step, "_pb_ilen", "_pb_ihead", "12")
    rng_bytes = F.when(rng.isNotNull(), F.concat(F.col("_pb_ihead"), F.col("_pb_inner"))).otherwise(_empty())
    body = F.concat(F.col("_pb_rhead"), F.col("_pb_rid"), rng_bytes)
    return step.withColumn(out, F.when(F.col(request_id).isNotNull(), body)).drop(
        *[c for c in step.columns if c.startswith("_pb_")]
    )


def with_time_range_bytes(df: DataFrame, time_range: str, out: str = "payload") -> DataFrame:
    """Adds the wire bytes of a ``visitTime`` message; a bound that is NULL is not written."""
    bounds = df.withColumns({"_pb_s": F.col(time_range).getField("start_time"), "_pb_e": F.col(time_range).getField("end_time")})
    encoded = _with_varint(_with_varint(bounds, "_pb_s", "_pb_sv", "08"), "_pb_e", "_pb_ev", "10")
    return encoded.withColumn(out, F.concat("_pb_sv", "_pb_ev")).drop("_pb_s", "_pb_e", "_pb_sv", "_pb_ev")


def _descriptor_bytes(request_id_type: int) -> bytes:
    from google.protobuf import descriptor_pb2 as d

    f = d.FileDescriptorProto(name=f"visit_log_{request_id_type}.proto", package=f"kf{request_id_type}", syntax="proto2")
    rng = f.message_type.add(name=TIME_RANGE)
    rng.field.add(name="startTime", number=1, label=d.FieldDescriptorProto.LABEL_OPTIONAL,
                  type=d.FieldDescriptorProto.TYPE_INT64)
    rng.field.add(name="endTIme", number=2, label=d.FieldDescriptorProto.LABEL_OPTIONAL,
                  type=d.FieldDescriptorProto.TYPE_INT64)
    req = f.message_type.add(name=REQUEST)
    req.field.add(name="requestId", number=1, label=d.FieldDescriptorProto.LABEL_REQUIRED, type=request_id_type)
    req.field.add(name="visitTimeRange", number=2, label=d.FieldDescriptorProto.LABEL_OPTIONAL,
                  type=d.FieldDescriptorProto.TYPE_MESSAGE, type_name=f".kf{request_id_type}.{TIME_RANGE}")
    return f.SerializeToString()


def message_class(as_bytes: bool = True):
    """The ``request`` message class, built once per process.

    It lies in the ``protobuf`` package's own pool: this module is shipped to
    the executors with its globals, and message classes cannot be shipped.
    """
    from google.protobuf import descriptor_pb2 as d
    from google.protobuf import descriptor_pool, message_factory

    kind = d.FieldDescriptorProto.TYPE_BYTES if as_bytes else d.FieldDescriptorProto.TYPE_STRING
    pool, name = descriptor_pool.Default(), f"kf{kind}.{REQUEST}"
    try:
        found = pool.FindMessageTypeByName(name)
    except KeyError:
        pool.AddSerializedFile(_descriptor_bytes(kind))
        found = pool.FindMessageTypeByName(name)
    return message_factory.GetMessageClass(found)


def decode_one(data: bytes | None) -> tuple[bool, str | None, dict | None, str | None]:
    """``(valid, request_id, time_range, error)`` for one message value."""
    if data is None:
        return False, None, None, "null value"
    cls = message_class(True)
    msg = cls()
    try:
        msg.ParseFromString(data)
    except Exception as exc:
        return False, None, None, f"malformed or truncated message: {exc}"
    if not msg.IsInitialized():
        return False, None, None, "missing required field requestId"
    rid = msg.requestId.decode("utf-8", errors="replace")
    rng = None
    if msg.HasField("visitTimeRange"):
        r = msg.visitTimeRange
        rng = {
            "start_time": r.startTime if r.HasField("startTime") else None,
            "end_time": r.endTIme if r.HasField("endTIme") else None,
        }
    return True, rid, rng, None


DECODED_SCHEMA = pa.schema(
    [
        ("valid", pa.bool_()),
        ("request_id", pa.string()),
        ("visit_time_range", pa.struct([("start_time", pa.int64()), ("end_time", pa.int64())])),
        ("error", pa.string()),
    ]
)


def decode_batches(batches: Iterator[pa.RecordBatch], value_col: str, keep: list[str]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: decodes ``value_col`` of each batch, keeping ``keep`` columns."""
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(value_col)).to_pylist()
        decoded = [decode_one(v) for v in values]
        cols = [batch.column(batch.schema.get_field_index(k)) for k in keep]
        arrays = [
            pa.array([d[0] for d in decoded], pa.bool_()),
            pa.array([d[1] for d in decoded], pa.string()),
            pa.array([d[2] for d in decoded], DECODED_SCHEMA.field("visit_time_range").type),
            pa.array([d[3] for d in decoded], pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(cols + arrays, names=keep + DECODED_SCHEMA.names)
