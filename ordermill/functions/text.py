"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

MIN_PHONE_LENGTH = 7


def folded(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase the text."""
    return lower(trim(text))


def phone_digits(phone: Column | str) -> Column:
    """Extract the digits of a phone number; null for placeholders (too short or a single repeated digit)."""
    digits = regexp_replace(phone, "[^0-9]", "")
    has_distinct_digits = replace(digits, substring(digits, 1, 1)) != ""
    return when((length(digits) >= MIN_PHONE_LENGTH) & has_distinct_digits, digits)


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams; empty for text shorter than three code points."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...))."), 1))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words (sequences of letters); empty for null."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}]+"), 0)
