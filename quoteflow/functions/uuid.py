"""Version-1 UUIDs: recovering the event time they carry, and minting deterministic ones.

A version-1 UUID stores a 60-bit count of 100 ns ticks since 1582-10-15.  In the 32 hex digits
``h`` of a UUID the count is ``h[13..15] . h[8..11] . h[0..7]`` and ``h[12]`` is the version.
Everything here is a native expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 100 ns ticks between 1582-10-15 (the UUID epoch) and 1970-01-01.
GREGORIAN_OFFSET_TICKS = 122192928000000000


def _bare(u: Column) -> Column:
    """The text without a leading ``urn:`` and ``uuid:``, surrounding braces and hyphens."""
    return F.replace(F.regexp_replace(u, r"^(?:urn:)?+(?:uuid:)?+\{*+|\}+$", ""), F.lit("-"), F.lit(""))


def uuid_hex(u: Column) -> Column:
    """The UUID's 32 hex digits as written, or NULL when the text is not a version-1 UUID.

    Drops a leading ``urn:`` and ``uuid:``, surrounding braces and every hyphen; nothing is trimmed.
    The text is valid when exactly 32 hex digits remain and the 13th is ``1``.
    """
    s = _bare(u)
    return F.when(s.rlike(r"^[0-9a-fA-F]{12}1[0-9a-fA-F]{19}$"), s)


def quote_id(u: Column) -> Column:
    """Identity of a quote: its UUID as 32 lower-case hex digits (NULL unless version 1)."""
    return F.lower(uuid_hex(u))


def any_uuid_id(u: Column) -> Column:
    """32 lower-case hex digits of any UUID text (no version check), NULL when malformed."""
    s = F.lower(_bare(u))
    return F.when(s.rlike(r"^[0-9a-f]{32}$"), s)


def uuid_ticks(h: Column) -> Column:
    """60-bit tick count from 32 hex digits (as returned by :func:`uuid_hex`)."""
    hexticks = F.concat(F.substring(h, 14, 3), F.substring(h, 9, 4), F.substring(h, 1, 8))
    return F.conv(hexticks, 16, 10).cast("bigint")


def uuid_event_micros(u: Column) -> Column:
    """Microseconds since 1970-01-01 UTC carried by a version-1 UUID; NULL for anything else.

    ``(ticks - offset)`` integer-divided by 10, computed exactly in decimal arithmetic.
    """
    ticks = uuid_ticks(uuid_hex(u)) - F.lit(GREGORIAN_OFFSET_TICKS)
    return F.floor(ticks.cast("decimal(20,0)") / F.lit(10)).cast("bigint")


def uuid_timestamp(u: Column) -> Column:
    """Event time of a version-1 UUID as a timestamp; NULL for NULL, malformed or other versions."""
    return F.timestamp_micros(uuid_event_micros(u).cast("bigint"))


def uuid_node(u: Column) -> Column:
    """The node field (last 12 hex digits, lower case): which host minted the UUID."""
    return F.substring(quote_id(u), 21, 12)


def mint_time_uuid(ts: Column, *identity: Column) -> Column:
    """A version-1 UUID whose time is ``ts`` and whose other bits depend only on ``identity``.

    The time field holds ``ts`` in 100 ns ticks, so :func:`uuid_timestamp` returns ``ts`` exactly.
    The clock sequence carries the low 14 bits of the last identity column (a row position), and
    the node is a 48-bit hash of the others with the multicast bit set, as RFC 4122 asks for a node
    that is not a MAC address.  A rerun with the same identity gives the same UUID.
    """
    ticks = F.unix_micros(ts) * 10 + F.lit(GREGORIAN_OFFSET_TICKS)
    h = F.lpad(F.lower(F.hex(ticks)), 15, "0")
    *group, pos = identity
    seq = F.lit(0x8000) + F.pmod(pos.cast("bigint"), F.lit(0x4000))
    node_bits = F.pmod(F.xxhash64(*group), F.lit(1 << 48)).bitwiseOR(F.lit(1 << 40))
    return F.concat_ws(
        "-",
        F.substring(h, 8, 8),
        F.substring(h, 4, 4),
        F.concat(F.lit("1"), F.substring(h, 1, 3)),
        F.lpad(F.lower(F.hex(seq)), 4, "0"),
        F.lpad(F.lower(F.hex(node_bits)), 12, "0"),
    )
