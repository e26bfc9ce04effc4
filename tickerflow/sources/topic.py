"""The trade topic: JSON message codec, decode and quarantine rules.

A message is good when its payload is valid UTF-8 and one JSON object with
all 14 trade keys, each value null or of its JSON type, and an ISO-8601
``event_timestamp`` carrying an offset or ``Z``.  Extra keys are ignored.
Everything is decided by built-in expressions over the payload parsed once
as a variant, so decoding runs in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow import config
from tickerflow.schemas import TRADE_FIELDS, TRADE_FIELD_NAMES

# ISO-8601 instant with an offset or Z.  Fraction digits after the sixth are cut off first.
EVENT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Text rendering of a timestamp in the producer's message format.
PRODUCER_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

# Quarantine reasons, in the order they are tested.
REASONS = ("bad_encoding", "bad_json", "missing_key", "wrong_type", "bad_timestamp")

_STRING_FIELDS = tuple(f.name for f in TRADE_FIELDS.fields if f.dataType.typeName() in ("string", "timestamp"))
_DOUBLE_FIELDS = tuple(f.name for f in TRADE_FIELDS.fields if f.dataType.typeName() == "double")

_INTEGRAL_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def _type_ok(kind: Column, name: str, doc: Column) -> Column:
    """A value's variant type (``VOID`` for JSON null) suits the field.

    An integral number is one without a fractional part, so ``3.0`` and
    ``1e3`` are integral while ``2.5`` is not.  It has to fit into 64 bits.
    """
    if name in _STRING_FIELDS:
        typed = kind == "STRING"
    elif name in _DOUBLE_FIELDS:
        typed = kind.rlike(_NUMBER_TYPE)
    else:
        value = F.try_variant_get(doc, f"$.{name}", "double")
        whole = F.coalesce(kind.isin("DOUBLE", "FLOAT") & (value == F.floor(value)), F.lit(False))
        fits = F.try_variant_get(doc, f"$.{name}", "bigint").isNotNull()
        typed = (kind.rlike(_INTEGRAL_TYPE) | whole) & fits
    return (kind == "VOID") | typed


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns evaluated exactly once per row.

    The columns come out of a one-element ``inline`` generator.  Filters on
    generated columns are not pushed below the generator, so the optimizer
    cannot copy an expensive expression (such as a JSON parse) into every
    place that reads it.
    """
    packed = F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))
    return df.select("*", F.inline(packed))


def _single_value(text: Column) -> Column:
    """The text is exactly one JSON value ending in ``}``, with nothing after it.

    JSON readers stop after the first complete value and ignore the rest, so
    the text is read as the only element of an array: any trailing text then
    breaks the array's syntax or adds a second element.
    """
    elements = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    ends_object = text.rlike(r"\}[ \t\n\r]*$")
    return F.coalesce((elements == 1) & ends_object, F.lit(False))


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Messages with their parsed document (``_doc``), event time
    (``_event_ts``) and the reason a bad one is rejected (NULL when good).

    The payload must be a single JSON object with nothing after it; it is then
    parsed once per message as a variant.  Each key's variant type is read once: NULL when the key is missing, ``VOID`` for an
    explicit null, else the JSON type of the value.
    """
    text = F.col("payload").cast("string")
    valid_utf8 = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    parsed = _once(messages, _utf8=valid_utf8, _doc=F.when(valid_utf8 & _single_value(text), F.try_parse_json(text)))
    doc = F.col("_doc")
    typed = _once(
        parsed,
        _is_object=F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False)),
        _kinds=F.struct(*[F.schema_of_variant(_field(doc, n)).alias(n) for n in TRADE_FIELD_NAMES]),
        _event_ts=F.try_to_timestamp(
            F.regexp_replace(F.try_variant_get(doc, "$.event_timestamp", "string"), r"(\.\d{6})\d+", "$1"),
            F.lit(EVENT_TIMESTAMP_FORMAT)),
    )
    kinds = F.col("_kinds")
    has_all = None
    types_ok = None
    for name in TRADE_FIELD_NAMES:
        present = kinds[name].isNotNull()
        ok = _type_ok(kinds[name], name, doc)
        has_all = present if has_all is None else has_all & present
        types_ok = ok if types_ok is None else types_ok & ok
    ts_ok = (kinds["event_timestamp"] == "VOID") | F.col("_event_ts").isNotNull()
    reason = (
        F.when(F.col("payload").isNull(), F.lit("bad_json"))
        .when(~F.col("_utf8"), F.lit("bad_encoding"))
        .when(~F.col("_is_object"), F.lit("bad_json"))
        .when(~has_all, F.lit("missing_key"))
        .when(~types_ok, F.lit("wrong_type"))
        .when(~ts_ok, F.lit("bad_timestamp"))
    )
    return typed.withColumn("reason", reason)


def _typed_fields(doc: Column) -> list[Column]:
    cols = []
    for f in TRADE_FIELDS.fields:
        if f.name == "event_timestamp":
            cols.append(F.col("_event_ts").alias(f.name))
        else:
            cols.append(F.try_variant_get(doc, f"$.{f.name}", f.dataType.simpleString()).alias(f.name))
    return cols


def good_trades(parsed: DataFrame, keep_position: bool = True) -> DataFrame:
    """Typed trade rows of the good messages of ``parsed_messages`` output."""
    position = ["msg_partition", "msg_offset"] if keep_position else []
    return parsed.filter(F.col("reason").isNull()).select(*position, *_typed_fields(F.col("_doc")))


def bad_messages(parsed: DataFrame) -> DataFrame:
    """Rejected messages of ``parsed_messages`` output, with their reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "msg_partition", "msg_offset", "msg_timestamp", "payload", "reason"
    )


def decode_trades(messages: DataFrame, keep_position: bool = True) -> DataFrame:
    """Good messages as typed trade rows, values copied unchanged and the
    event time converted to its UTC instant.  Works on batch and streaming
    DataFrames alike."""
    return good_trades(parsed_messages(messages), keep_position)


def quarantine_trades(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the first reason they fail."""
    return bad_messages(parsed_messages(messages))


def encode_trades(trades: DataFrame) -> DataFrame:
    """Trades as unkeyed JSON messages in the producer's format.

    The 14 fields are written in the producer's key order; NULLs are written
    as JSON null and the event time as UTC text with six fraction digits and
    ``+00:00``.
    """
    fields = [
        F.date_format(F.col(n), PRODUCER_TIMESTAMP_FORMAT).alias(n) if n == "event_timestamp" else F.col(n)
        for n in TRADE_FIELD_NAMES
    ]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return trades.select(value.alias("value"))


def publish_trades(trades: DataFrame, fmt: str = "text", options: dict[str, str] | None = None,
                   path: str | None = None) -> None:
    """Publish trades as unkeyed JSON messages to the trade topic.

    ``fmt`` is ``kafka`` on a cluster with the Kafka connector (options hold
    ``kafka.bootstrap.servers``; the topic defaults to ``trades``); a file
    format such as ``text`` writes the same ``value`` column, one message per
    line, to ``path`` for offline use.  No key column is written.
    """
    options = dict(options or {})
    out = encode_trades(trades)
    if fmt == "kafka":
        topic = options.pop("topic", config.TRADE_TOPIC)
        out.write.format("kafka").options(**options).option("topic", topic).save()
    else:
        out.write.format(fmt).options(**options).mode("append").save(path)
