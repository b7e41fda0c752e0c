"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix that machine agents append to the host name a node reports.
JAVA_MA_SUFFIX = "-java-MA"


def clean_machine_name(machine_name: Column) -> Column:
    """Remove exactly one trailing ``-java-MA``; case-sensitive, nulls stay null.

    ``\\z`` anchors at the very end of the text, so a trailing newline is not
    mistaken for the end.
    """
    return F.regexp_replace(machine_name, F.lit(JAVA_MA_SUFFIX + r"\z"), F.lit(""))


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 bytes in upper-case hex, keeping ``A-Z a-z 0-9 - _ . ~ /``.

    ``url_encode`` follows HTML form encoding, so its output is adjusted: a space
    becomes ``%20`` (a literal plus is already ``%2B``), ``*`` is encoded, and
    ``~`` and ``/`` are restored.
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    return F.replace(encoded, F.lit("%2F"), F.lit("/"))


def blank_to_null(text: Column) -> Column:
    """An empty string counts as missing."""
    return F.when(text != F.lit(""), text)


def snake_label(label: str) -> str:
    """Report header to a column name: lower case, runs of ``|`` or spaces as ``_``."""
    import re

    return re.sub(r"[| ]+", "_", label.strip()).lower()
