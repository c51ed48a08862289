"""IPv4 endpoint expressions.

Addresses are read from the socket as a 32-bit value whose lowest byte
is the first octet, so raw 16777343 (hex 100007f) is 127.0.0.1. Ports
are read in network byte order and have their two bytes swapped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_ADDRESS = r"\A[0-9a-fA-F]{1,8}\z"
DECIMAL_PORT = r"\A[0-9]{1,5}\z"


def dotted_quad(raw: Column) -> Column:
    """Dotted text of a raw address, lowest byte first; null stays null."""
    octets = [F.shiftright(raw, s).bitwiseAND(255).cast("string") for s in (0, 8, 16, 24)]
    return F.when(raw.isNotNull(), F.concat_ws(".", *octets))


def host_order_port(raw: Column) -> Column:
    """Port with its two bytes swapped: (raw mod 256) * 256 + floor(raw / 256)."""
    return (F.pmod(raw, F.lit(256)) * 256 + F.floor(raw / 256)).cast("int")


def hex_text(raw: Column) -> Column:
    """Lowercase hexadecimal without padding or prefix."""
    return F.format_string("%x", raw)


def is_hex_address(token: Column) -> Column:
    """True when the token is 1 to 8 hex digits of either case."""
    return F.coalesce(token.rlike(HEX_ADDRESS), F.lit(False))


def is_port_token(token: Column) -> Column:
    """True when the token is 1 to 5 decimal digits of value at most 65535."""
    ok = token.rlike(DECIMAL_PORT) & (token.try_cast("int") <= 65535)
    return F.coalesce(ok, F.lit(False))


def hex_value(token: Column) -> Column:
    """Value of a validated hex token as a long."""
    return F.conv(token, 16, 10).try_cast("long")
