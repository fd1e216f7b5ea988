"""IPv4 parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_PATTERN = r"\A(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}\z"
_LOOSE_IPV4 = r"\A[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"  # $ would also match before a last line break


def ipv4_to_long(ip: Column | str) -> Column:
    """32-bit value of a dotted-quad IPv4 address; NULL for anything else.

    Four dot-separated decimal numbers 0-255 (leading zeros allowed).
    """
    c = F.col(ip) if isinstance(ip, str) else ip
    parts = F.split(c, r"\.")
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    valid = c.rlike(_LOOSE_IPV4)
    for o in octets:
        valid = valid & (o <= 255)
    value = (octets[0] * 16777216) + (octets[1] * 65536) + (octets[2] * 256) + octets[3]
    return F.when(valid, value)
