"""Row keys and fingerprints: MD5-based salts that spread devices over the key space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a missing device code.
NULL_TEXT = "null"
# Hex digits of the MD5 kept as the salt prefix of a row key.
SALT_DIGITS = 6


def fingerprint(text: Column) -> Column:
    """Full MD5 of the UTF-8 text as 32 upper-case hex digits (NULL stays NULL)."""
    return F.upper(F.md5(text))


def is_blank(text: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return text.isNull() | text.rlike(r"^\s*$")


def salted_row_key(device: Column, timestamp: Column, feature: Column | None = None) -> Column:
    """``XXXXXX|timestamp``: upper-case MD5 prefix of the device (plus ``|feature``
    when the feature is not blank) and the raw millisecond timestamp.

    A NULL device is hashed as the text ``null``; the code is not trimmed or
    case-folded, so equal keys mean byte-equal device codes.
    """
    hashed = F.coalesce(device, F.lit(NULL_TEXT))
    if feature is not None:
        hashed = F.when(is_blank(feature), hashed).otherwise(F.concat(hashed, F.lit("|"), feature))
    prefix = F.substring(fingerprint(hashed), 1, SALT_DIGITS)
    return F.concat(prefix, F.lit("|"), timestamp.cast("string"))
