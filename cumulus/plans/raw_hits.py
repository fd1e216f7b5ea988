"""Batch jobs over the hit topic's messages (``raw_hits``): validation, geolocation, sessions."""

from __future__ import annotations

import ipaddress
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from cumulus.operators import geo
from cumulus.operators.lookup import lookup_enrich
from cumulus.operators.sessions import session_quantiles, session_stats, sessionize
from cumulus.sources.raw_hits import parse_hits, valid_hits
from cumulus.sources.tables import read_table

SESSION_GAP_SECONDS = 300


def raw_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_hits")


def ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_ranges")


def raw_hits_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its parsed fields, validity and the sorted reasons it fails."""
    return parse_hits(raw_hits(spark, data_dir)).select(
        "topic_partition", "msg_offset", "event_time", "url", "host", "ip", "referrer", "is_valid", "reasons")


def ip_geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country, state, city and geodata JSON for every distinct IP of the valid messages."""
    per_ip = valid_hits(raw_hits(spark, data_dir)).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    out = geo.geo_enrich(per_ip, "ip", ip_ranges(spark, data_dir))
    return out.select("ip", "ip_number", "country", "state", "city", "geodata", "hits")


def hit_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per (ip, host) over all valid messages, with nothing dropped for lateness."""
    return sessionize(valid_hits(raw_hits(spark, data_dir)), ["ip", "host"], "event_time", gap_seconds)


def host_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, events and mean events per session for each host."""
    return session_stats(hit_sessions(spark, data_dir), ["host"])


def session_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session count and approximate median and 90th percentile of events per session, per host."""
    return session_quantiles(hit_sessions(spark, data_dir), ["host"])


def country_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and events per session by visitor country ('' when the IP cannot be placed)."""
    sessions = geo.geo_enrich(hit_sessions(spark, data_dir), "ip", ip_ranges(spark, data_dir))
    sessions = sessions.withColumn("country", F.coalesce("country", F.lit("")))
    return session_stats(sessions, ["country"])


# Fields an address resolver returns, and what a failed lookup reports.
ADDRESS_SCHEMA = StructType([StructField("ip_version", StringType()), StructField("is_private", BooleanType()),
                             StructField("is_global", BooleanType())])
ADDRESS_FALLBACK = {"ip_version": "unknown", "is_private": None, "is_global": None}


def classify_addresses(ips: Sequence[str]) -> dict:
    """A resolver: address family and scope of each parseable address (others are left out)."""
    out = {}
    for ip in ips:
        try:
            addr = ipaddress.ip_address(ip)
        except ValueError:
            continue
        out[ip] = {"ip_version": str(addr.version), "is_private": addr.is_private, "is_global": addr.is_global}
    return out


def external_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IP of the valid messages: hits plus what the address resolver reports, or the fallback."""
    per_ip = valid_hits(raw_hits(spark, data_dir)).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    return lookup_enrich(per_ip, "ip", classify_addresses, ADDRESS_SCHEMA, ADDRESS_FALLBACK).select(
        "ip", "hits", "ip_version", "is_private", "is_global", "lookup_ok")
