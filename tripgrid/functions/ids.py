"""Deterministic identifiers computed with built-in hash functions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace of the listing point ids.
POINT_NAMESPACE = "12345678-1234-5678-1234-567812345678"


def uuid5(name: Column, namespace: str = POINT_NAMESPACE) -> Column:
    """Version-5 UUID of the UTF-8 text ``name`` in ``namespace``, lower-case hex.

    SHA-1 over namespace bytes + name bytes; the version nibble becomes 5 and
    the variant bits 10, exactly as RFC 4122 specifies.
    """
    ns_hex = uuid.UUID(namespace).hex
    digest = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(name, "UTF-8")))
    variant = F.lower(F.conv(
        F.format_string("%d", F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3) + 8),
        10, 16))
    return F.when(name.isNotNull(), F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    ))


_BASE36_SPAN = 36 ** 10
_NUMERIC_SPAN = 10 ** 10
_SCRAMBLE = 7919  # odd and not a multiple of 5, so n -> n * 7919 mod 10^10 is a bijection


def location_id(property_id: Column) -> Column:
    """`LC` plus 10 upper-case base-36 characters, a pure function of the listing id.

    Ids of the usual `PR` + 10 digits form map one-to-one onto codes below
    10^10 (a multiplicative bijection), so they never collide. Any other id is
    hashed (SHA-256) into the disjoint range [10^10, 36^10).
    """
    digits = F.regexp_extract(property_id, r"^PR(\d{10})$", 1)
    numeric = (digits.cast("long") * F.lit(_SCRAMBLE)) % F.lit(_NUMERIC_SPAN)
    hashed = F.lit(_NUMERIC_SPAN) + (
        F.conv(F.substring(F.sha2(property_id, 256), 1, 15), 16, 10).cast("decimal(20,0)")
        % F.lit(_BASE36_SPAN - _NUMERIC_SPAN)).cast("long")
    code = F.when(digits != "", numeric).otherwise(hashed)
    text = F.upper(F.conv(code.cast("string"), 10, 36))
    return F.when(property_id.isNotNull(), F.concat(F.lit("LC"), F.lpad(text, 10, "0")))
