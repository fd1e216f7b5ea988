"""The hit topic's messages: declared record schema and validation with reasons.

Each message payload should be a JSON object with string fields url,
referrer, user_agent, host, ip, headers and event_time, the last in the exact
form ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (a UTC instant).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
EVENT_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
MESSAGE_KEYS = ["topic_partition", "msg_offset"]


def parse_event_time(text: Column) -> Column:
    """The instant of an exact ``yyyy-MM-ddTHH:mm:ss.SSSZ`` string; NULL for anything else."""
    return F.when(text.rlike(EVENT_TIME_SHAPE), F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN)))


def json_object(text: Column) -> Column:
    """The VARIANT of a text that is one JSON object and nothing else; NULL for anything else.

    The parser stops after the first value.  Put in an array and in an object,
    no text that goes on after its value closes both, so neither is accepted.
    An object that names a field twice is malformed.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"p":'), text, F.lit("}")))
    value = F.try_variant_get(in_object, "$.p", "variant")
    return F.when(in_array.isNotNull() & F.schema_of_variant(value).startswith("OBJECT"), value)


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def parse_hits(raw: DataFrame, keep_payload: bool = False) -> DataFrame:
    """One row per message with its fields, parsed event time, validity and sorted reasons.

    A payload that is not a JSON object gets ``['malformed_json']`` and NULL
    fields.  Otherwise reasons are missing_event_time (absent, NULL or
    empty), bad_event_time (present but not in the exact form), and
    missing_host / missing_url / missing_ip (absent, empty or not a string).
    Stateless and column-only, so it serves batch and streaming alike.
    """
    # The payload is parsed once: ``inline`` hands the parsed value on as a column, which also keeps
    # later filters from being pushed into (and re-running) the JSON parse.
    keep = [c for c in raw.columns if keep_payload or c != "payload"]
    p = raw.select(*raw.columns, F.inline_outer(F.array(F.struct(json_object(F.col("payload")).alias("_json")))))
    obj = F.col("_json").isNotNull()
    value = {n: F.try_variant_get("_json", f"$.{n}", "variant") for n in ("url", "host", "ip", "referrer", "event_time")}
    field = {n: F.when(F.schema_of_variant(v) == "STRING", v.cast("string")) for n, v in value.items()}
    # A time that is not a string is there, but not in the right form.
    et_text = F.when(F.schema_of_variant(value["event_time"]) != "VOID", F.coalesce(field["event_time"], F.lit("?")))
    parsed = parse_event_time(et_text)
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(_blank(et_text), F.lit("missing_event_time")),
        F.when(~_blank(et_text) & parsed.isNull(), F.lit("bad_event_time")),
        F.when(_blank(field["host"]), F.lit("missing_host")),
        F.when(_blank(field["url"]), F.lit("missing_url")),
        F.when(_blank(field["ip"]), F.lit("missing_ip")),
    )))
    reasons = F.when(obj, reasons).otherwise(F.array(F.lit("malformed_json")))
    return p.select(
        *keep,
        parsed.alias("event_time"),
        field["url"].alias("url"), field["host"].alias("host"), field["ip"].alias("ip"),
        field["referrer"].alias("referrer"),
        reasons.alias("reasons"),
    ).withColumn("is_valid", F.size("reasons") == 0)


def valid_hits(raw: DataFrame) -> DataFrame:
    """Messages that pass validation; redelivered copies stay separate messages."""
    return parse_hits(raw).filter(F.col("is_valid"))
