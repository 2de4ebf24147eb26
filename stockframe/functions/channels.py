"""Sales channel normalisation and the default channel policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default channel policy: channels reported on, and channels always left out.
ALLOW_CHANNELS = ("online", "retail", "wholesale")
EXCLUDE_CHANNELS = ("others",)

# Normalised channels that form their own group in channel-level reports;
# every other value (NULL and empty included) is reported as 'unknown'.
CHANNEL_GROUPS = ("online", "retail", "wholesale", "others")
UNKNOWN_GROUP = "unknown"

# The characters Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Spark's trim() only removes U+0020, so feeds padded with tabs, no-break or
# ideographic spaces need this explicit set.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Text with leading and trailing Unicode whitespace removed."""
    return F.btrim(_col(c).cast("string"), F.lit(UNICODE_WHITESPACE))


def normalized_channel(c: Column | str = "channel") -> Column:
    """Channel stripped of Unicode whitespace at both ends and lower-cased.

    NULL stays NULL; the stored spelling is never overwritten by callers, only
    compared through this expression.
    """
    return F.lower(strip_unicode(c))


def normalize_list(values) -> list[str]:
    """Policy list entries compared the same way as the channel values."""
    return [v.strip(UNICODE_WHITESPACE).lower() for v in values if v is not None]


def channel_group(c: Column | str = "channel") -> Column:
    """'online', 'retail', 'wholesale' or 'others' when the channel normalises
    to one of them, else 'unknown' (NULL and empty included)."""
    norm = normalized_channel(c)
    return F.when(norm.isin(*CHANNEL_GROUPS), norm).otherwise(F.lit(UNKNOWN_GROUP))


def channel_verdict(
    c: Column | str = "channel",
    allow=ALLOW_CHANNELS,
    exclude=EXCLUDE_CHANNELS,
) -> Column:
    """'allowed', 'excluded' or 'unknown' under a channel policy."""
    norm = normalized_channel(c)
    return (
        F.when(norm.isin(*normalize_list(allow)), F.lit("allowed"))
        .when(norm.isin(*normalize_list(exclude)), F.lit("excluded"))
        .otherwise(F.lit("unknown"))
    )
