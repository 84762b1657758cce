"""Row fingerprints, surrogate keys and binary key encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fingerprint format: value separator, null placeholder and ID length in hex digits.
SEPARATOR = "|"
NULL_PLACEHOLDER = "<null>"
FINGERPRINT_DIGITS = 32

# The first byte of a packed key identifies the payload encoding.
PACKED_HEX_TAG = b"\x00"
PACKED_TEXT_TAG = b"\x01"


def row_fingerprint(*values: Column) -> Column:
    """Return a deterministic row ID: the truncated SHA-256 hex digest of the values cast to strings."""
    string_values = [
        F.coalesce(value.cast("string"), F.lit(NULL_PLACEHOLDER)) for value in values
    ]
    return F.substring(
        F.sha2(F.concat_ws(SEPARATOR, *string_values), 256), 1, FINGERPRINT_DIGITS
    )


def pack_key(key: Column) -> Column:
    """Losslessly encode a string key as binary. Even-length lowercase hex, such as a fingerprint, halves in size."""
    hex_bytes = F.unhex(key)
    packed_text = F.concat(F.lit(PACKED_TEXT_TAG), key.cast("binary"))
    return F.when(
        F.lower(F.hex(hex_bytes)) == key, F.concat(F.lit(PACKED_HEX_TAG), hex_bytes)
    ).otherwise(packed_text)


def unpack_key(packed_key: Column) -> Column:
    """Decode the output of `pack_key` back to the original string."""
    tag = F.substring(packed_key, 1, 1)
    payload = F.substr(packed_key, F.lit(2))
    return F.when(tag == F.lit(PACKED_HEX_TAG), F.lower(F.hex(payload))).otherwise(
        payload.cast("string")
    )


def surrogate_key(first: Column, *others: Column) -> Column:
    """Return the MD5 hash of the concatenated labels, or null if any label is null.

    The separator is not escaped, so labels that contain it can collide. A uniqueness test on the
    dimension detects such collisions.
    """
    return F.md5(
        F.concat(first, *[F.concat(F.lit(SEPARATOR), label) for label in others])
    )
