"""IP geolocation as a distributed range join against an IP block table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.ip import ipv4_to_long

BIN_BITS = 16


def binned_ranges(ranges: DataFrame, fields: Sequence[str], bin_bits: int = BIN_BITS) -> DataFrame:
    """One row per address bin with the blocks that touch it, the largest ip_from first: (_bin, _blocks).

    With non-overlapping blocks there are at most ``2**(32 - bin_bits) +
    blocks`` of them in all, whatever the block sizes.
    """
    touched = F.sequence(F.shiftright("ip_from", bin_bits), F.shiftright("ip_to", bin_bits))
    return (ranges.select(F.struct("ip_from", "ip_to", F.struct(*fields).alias("place")).alias("_block"), F.explode(touched).alias("_bin"))
            .groupBy("_bin").agg(F.sort_array(F.collect_list("_block"), asc=False).alias("_blocks")))


def geo_lookup(df: DataFrame, ip_number: str, ranges: DataFrame, fields: Sequence[str] = ("country", "state", "city"),
               bin_bits: int = BIN_BITS) -> DataFrame:
    """Attach the fields of the block with ip_from <= n <= ip_to (largest ip_from) to each row.

    One plain join on the address bin, which Spark broadcasts if the blocks
    are few and otherwise splits where one address has very many rows; the
    block is then picked inside the row.  Rows without a match keep NULL fields.
    """
    n = F.col(ip_number)
    joined = df.withColumn("_bin", F.shiftright(n, bin_bits)).join(binned_ranges(ranges, fields, bin_bits), "_bin", "left")
    block = F.get(F.filter("_blocks", lambda b: (b["ip_from"] <= n) & (n <= b["ip_to"])), F.lit(0))
    return joined.withColumn("_geo", block["place"]).select(*df.columns, *[F.col(f"_geo.{f}").alias(f) for f in fields])


def geodata_json(country: Column, state: Column, city: Column, matched: Column) -> Column:
    """``{"country":C,"state":S,"city":Y}`` with NULLs as ""; ``{}`` when nothing matched."""
    body = F.to_json(F.struct(F.coalesce(country, F.lit("")).alias("country"),
                              F.coalesce(state, F.lit("")).alias("state"),
                              F.coalesce(city, F.lit("")).alias("city")))
    return F.when(matched, body).otherwise(F.lit("{}"))


def geo_enrich(df: DataFrame, ip: str, ranges: DataFrame) -> DataFrame:
    """Add ip_number, country, state, city and the geodata JSON for the ``ip`` column."""
    with_n = df.withColumn("ip_number", ipv4_to_long(ip))
    out = geo_lookup(with_n, "ip_number", ranges)
    return out.withColumn("geodata", geodata_json(F.col("country"), F.col("state"), F.col("city"),
                                                  F.col("country").isNotNull()))
