"""Decoding raw broker messages and envelope files with explicit schemas (never inference).

Scalar fields are first read as text, so that quoted numbers are accepted and a mismatched
value becomes null instead of voiding the whole record; text is then parsed with built-in
functions.  `json_object_keys` tells an object apart from arrays, scalars and broken text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.parsing import decimal_text, strict_int_text

# The uplink message as read off the broker: numbers as text, readings as a text map, and texts as
# they come, so that a number in place of a text can be told from one.
UPLINK_TEXT_SCHEMA = (
    "applicationID VARIANT, applicationName VARIANT, deviceName VARIANT, devEUI VARIANT, "
    "rxInfo ARRAY<STRUCT<gatewayID: STRING, uplinkID: STRING, name: STRING, rssi: STRING, "
    "loRaSNR: STRING, location: STRUCT<latitude: STRING, longitude: STRING, altitude: STRING>>>, "
    "txInfo STRUCT<frequency: STRING, dr: STRING>, adr BOOLEAN, fCnt STRING, fPort STRING, data VARIANT, "
    "object MAP<STRING, STRING>, id VARIANT, name VARIANT, type VARIANT, model VARIANT, received_at STRING")

CHANGE_TEXT_SCHEMA = "timestamp STRING, bot BOOLEAN, server_name STRING"

SHAPE_ENVELOPE_SCHEMA = "data ARRAY<STRING>"
SHAPE_TEXT_SCHEMA = "shape STRING, border STRING, x STRING, y STRING, color STRING"


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (repeated keys allowed)."""
    return F.json_object_keys(text).isNotNull()


def _text_only(value: Column) -> Column:
    """A variant's text, or null when it holds anything else."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _last_values(readings: Column) -> Column:
    """A map whose repeated keys keep their last value only."""
    keys, values = F.reverse(F.map_keys(readings)), F.reverse(F.map_values(readings))
    once = F.array_distinct(keys)
    last = F.transform(once, lambda k: F.get(values, (F.array_position(keys, k) - 1).cast("int")))
    return F.when(F.size(once) < F.size(keys), F.map_from_arrays(F.reverse(once), F.reverse(last))).otherwise(readings)


def decode_uplinks(messages: DataFrame, value: str = "value") -> DataFrame:
    """Typed uplink records from JSON text; `good` marks messages with an integer received_at.

    A repeated key keeps its last value, also among the readings; reading values keep their JSON
    text; a text field that holds another type is null; bad messages have every decoded column null.
    """
    j = F.from_json(F.col(value), UPLINK_TEXT_SCHEMA)
    received = strict_int_text(j["received_at"])
    good = F.coalesce(is_json_object(F.col(value)) & received.isNotNull(), F.lit(False))

    def g(c: Column) -> Column:
        return F.when(good, c)

    def text(name: str) -> Column:
        return g(_text_only(j[name])).alias(name)

    def number(name: str) -> Column:
        return g(strict_int_text(j[name]).cast("int")).alias(name)

    rx, tx = j["rxInfo"], j["txInfo"]
    typed_rx = F.transform(rx, lambda e: F.struct(
        e["gatewayID"].alias("gatewayID"), e["uplinkID"].alias("uplinkID"), e["name"].alias("name"),
        strict_int_text(e["rssi"]).cast("int").alias("rssi"), decimal_text(e["loRaSNR"]).alias("loRaSNR"),
        F.when(e["location"].isNotNull(), F.struct(*[e["location"][name].try_cast("double").alias(name)
                                                     for name in ("latitude", "longitude", "altitude")])).alias("location")))
    typed_tx = F.struct(*[strict_int_text(tx[name]).cast("int").alias(name) for name in ("frequency", "dr")])
    return messages.select(
        "*", good.alias("good"), text("devEUI"), text("deviceName"), text("id"), text("applicationID"), text("applicationName"),
        number("fCnt"), number("fPort"), g(received).alias("received_at"), g(F.size(rx)).alias("gateways"),
        g(F.when(rx.isNotNull(), typed_rx)).alias("rxInfo"), g(F.when(tx.isNotNull(), typed_tx)).alias("txInfo"),
        g(j["adr"]).alias("adr"), text("data"), g(_last_values(j["object"])).alias("object"), text("name"), text("type"), text("model"))


def uplink_decode_report(messages: DataFrame) -> DataFrame:
    """The columns reported for decoded uplinks (one row per input row)."""
    d = decode_uplinks(messages)
    return d.select("msg_id", "good", "devEUI", "deviceName", "id", "applicationID", "fCnt",
                    "received_at", F.when(F.col("gateways") >= 0, F.col("gateways")).cast("int").alias("gateways"),
                    F.col("object").alias("readings"))


def parse_events(messages: DataFrame, value: str = "value") -> DataFrame:
    """Schemaless decode: the parsed document as VARIANT plus a status.

    status: 'null' (no text), 'unparseable' (invalid JSON or a key repeated in one object),
    'not_object' (valid JSON that is not an object) or 'ok'.
    """
    doc = F.expr(f"try_parse_json({value})")
    kind = F.expr(f"schema_of_variant(try_parse_json({value}))")
    status = (F.when(F.col(value).isNull(), "null")
              .when(doc.isNull(), "unparseable")
              .when(~kind.startswith("OBJECT"), "not_object")
              .otherwise("ok"))
    return messages.select("*", doc.alias("doc"), status.alias("status"))


def schemaless_report(messages: DataFrame) -> DataFrame:
    """Status, number of top-level keys and the devEUI string member of each message."""
    p = parse_events(messages)
    ok = F.col("status") == "ok"
    dev = F.expr("variant_get(doc, '$.devEUI')")
    dev_text = F.when(F.expr("schema_of_variant(variant_get(doc, '$.devEUI'))") == "STRING",
                      F.expr("variant_get(doc, '$.devEUI', 'string')"))
    return p.select("msg_id", "status",
                    F.when(ok, F.size(F.json_object_keys("value"))).cast("int").alias("top_keys"),
                    F.when(ok & dev.isNotNull(), dev_text).alias("dev"))


def _variant_number(path: str) -> Column:
    """A JSON number, or a string holding a decimal number, at `path` of `doc`, as DOUBLE."""
    v = F.expr(f"variant_get(doc, '{path}')")
    kind = F.expr(f"schema_of_variant(variant_get(doc, '{path}'))")
    as_text = F.expr(f"variant_get(doc, '{path}', 'string')")
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "DOUBLE", "FLOAT", "SMALLINT", "TINYINT")
    return (F.when(v.isNull(), None)
            .when(numeric, F.expr(f"try_variant_get(doc, '{path}', 'double')"))
            .when(kind == "STRING", decimal_text(as_text)))


def _variant_int(path: str) -> Column:
    """A JSON integer, or a quoted integer, at `path` of `doc`, as INT."""
    kind = F.expr(f"schema_of_variant(variant_get(doc, '{path}'))")
    as_text = F.expr(f"variant_get(doc, '{path}', 'string')")
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.expr(f"try_variant_get(doc, '{path}', 'int')"))
            .when(kind == "STRING", strict_int_text(as_text).cast("int")))


def reading_paths(messages: DataFrame) -> DataFrame:
    """Nested path look-ups on parsed uplink documents: a reading, first gateway rssi, data rate."""
    p = parse_events(messages).where(F.col("status") == "ok")
    return p.select("msg_id", _variant_number("$.object.temperature").alias("temperature"),
                    _variant_int("$.rxInfo[0].rssi").alias("first_rssi"),
                    _variant_int("$.txInfo.dr").alias("dr"))


def decode_changes(messages: DataFrame, value: str = "value") -> DataFrame:
    """Change events: event time from epoch seconds, bot flag, site (JSON text only); raw text kept."""
    site = F.try_variant_get(F.try_parse_json(F.col(value)), "$.server_name", "variant")
    site_is_text = F.coalesce(F.schema_of_variant(site) == "STRING", F.lit(True))
    j = F.from_json(F.col(value), CHANGE_TEXT_SCHEMA)
    secs = strict_int_text(j["timestamp"])
    good = F.coalesce(is_json_object(F.col(value)) & secs.isNotNull(), F.lit(False))
    return messages.select(
        "msg_id", F.col("kafka_ts").alias("arrival"), good.alias("good"),
        F.when(good, F.timestamp_seconds(secs)).alias("event_ts"),
        F.when(good, j["bot"]).alias("bot"), F.when(good & site_is_text, j["server_name"]).alias("server_name"),
        F.col(value).alias("raw"))


def load_shape_envelopes(files: DataFrame) -> DataFrame:
    """One row per JSON-object element of each envelope's data array, timed by position."""
    env = F.from_json("body", SHAPE_ENVELOPE_SCHEMA)
    readable = is_json_object(F.col("body"))
    data_is_array = F.get_json_object("body", "$.data").startswith("[")
    rows = files.where(readable & F.coalesce(data_is_array, F.lit(False))).select(
        "batch_id", "published_at", F.posexplode(env["data"]).alias("pos", "element"))
    e = F.from_json("element", SHAPE_TEXT_SCHEMA)
    is_obj = is_json_object(F.col("element"))
    doc = F.expr("try_parse_json(element)")

    def text_member(name: str) -> Column:
        # Only JSON strings count; numbers or Booleans in these members are not text.
        kind = F.expr(f"schema_of_variant(variant_get(try_parse_json(element), '$.{name}'))")
        return F.when(doc.isNull() | (kind == "STRING"), e[name])

    return rows.where(is_obj).select(
        "batch_id", F.col("pos").cast("int").alias("pos"),
        (F.unix_millis("published_at") + F.col("pos") * 1000).alias("event_ms"),
        text_member("shape").alias("shape"), text_member("border").alias("border"),
        strict_int_text(e["x"]).alias("x"), strict_int_text(e["y"]).alias("y"),
        text_member("color").alias("color"))


def unreadable_envelopes(files: DataFrame) -> DataFrame:
    """Envelope files that yield no rows because they do not parse or lack a data array."""
    readable = is_json_object(F.col("body"))
    data_is_array = F.coalesce(F.get_json_object("body", "$.data").startswith("["), F.lit(False))
    return files.where(~F.coalesce(readable, F.lit(False)) | ~data_is_array).select(
        "batch_id", "source", F.when(~F.coalesce(readable, F.lit(False)), "unparseable")
        .otherwise("no_data_array").alias("reason"))


def message_classes(uplinks_json: DataFrame, changes: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per source and quality class, the number of raw messages (each row gets its first class)."""

    def classify(df: DataFrame, source: str, id_col: str, text: str, time_ok: Column) -> DataFrame:
        # Any one copy per id is the original; the remaining copies are replays.
        first = F.row_number().over(Window.partitionBy(id_col).orderBy(F.lit(1)))
        parsed_ok = F.json_object_keys(F.col(text)).isNotNull()
        valid_json = F.expr(f"try_parse_json({text}) IS NOT NULL") | F.expr(
            f"json_array_length({text}) IS NOT NULL") | parsed_ok
        cls = (F.when(F.col("__n") > 1, "replayed")
               .when(F.col(text).isNull(), "null")
               .when(~valid_json, "unparseable")
               .when(~parsed_ok, "not_object")
               .when(~F.coalesce(time_ok, F.lit(False)), "no_time")
               .otherwise("ok"))
        return (df.withColumn("__n", first).select(F.lit(source).alias("source"), cls.alias("class")))

    up_time = strict_int_text(F.from_json("value", "received_at STRING")["received_at"]).isNotNull()
    ch_time = strict_int_text(F.from_json("value", "timestamp STRING")["timestamp"]).isNotNull()
    sh_time = F.get_json_object("body", "$.data").startswith("[")
    unioned = (classify(uplinks_json, "uplink_json", "msg_id", "value", up_time)
               .unionByName(classify(changes, "change_feed", "msg_id", "value", ch_time))
               .unionByName(classify(shapes, "shape_batches", "batch_id", "body", sh_time)))
    return unioned.groupBy("source", "class").agg(F.count(F.lit(1)).alias("messages"))
