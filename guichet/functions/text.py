"""Normalising and tokenising the free text of requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_request(text: Column | str) -> Column:
    """Lowercase the text, then collapse and trim whitespace. Accents are preserved."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]{2,}+|[\t\r\n]", " "))


def words(text: Column | str, min_length: int = 1) -> Column:
    """Tokenise into lowercase runs of letters and combining marks; null gives an empty array."""
    pattern = rf"[\p{{L}}\p{{M}}]{{{min_length},}}+"
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def extract_cited_ticket_id(text: Column | str) -> Column:
    """Extract the first ticket ID written as ``#123``; null if absent or it overflows an int."""
    return F.regexp_substr(text, F.lit(r"(?<=#)[0-9]+")).try_cast("int")
