"""Column expressions shared by the operators and datasets."""

from stockframe.functions.channels import (
    ALLOW_CHANNELS,
    CHANNEL_GROUPS,
    EXCLUDE_CHANNELS,
    UNICODE_WHITESPACE,
    channel_group,
    channel_verdict,
    normalized_channel,
    strip_unicode,
)

__all__ = [
    "ALLOW_CHANNELS",
    "CHANNEL_GROUPS",
    "EXCLUDE_CHANNELS",
    "UNICODE_WHITESPACE",
    "channel_group",
    "channel_verdict",
    "normalized_channel",
    "strip_unicode",
]
