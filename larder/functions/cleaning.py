"""Column expressions that clean and validate customer fields.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
Regular expressions use Java's ``(?d)`` flag so that ``.`` excludes only ``\\n``, and the
Unicode category ``\\p{Nd}`` for digits, so that full-width and other decimal digits count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one provider label that is rewritten: 13-digit VISA cards are filed as 16-digit ones.
CARD_PROVIDER_RELABEL = {"VISA 13 digit": "VISA 16 digit"}

# Card numbers are kept only when their text has 15 or 16 characters.
CARD_NUMBER_LENGTHS = (15, 16)

# Something, '@', something, a dot, then at least two characters; '.' excludes only '\n'.
EMAIL_PATTERN = r"(?d)^.+@.+\..{2,}\z"

# An extension starts at the first lower-case 'x' followed by at least one more character
# on its line, and runs to the end of that line.
EXTENSION_PATTERN = r"(?d)x(.+)"
# Anchored at the start, so that only the first extension of several lines goes.
EXTENSION_CUT = r"(?d)\A([\s\S]*?)x.+"
NON_DIGIT = r"\P{Nd}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c, mapping: dict[str, str] = CARD_PROVIDER_RELABEL) -> Column:
    """Replace exact matches of the mapping's keys; other values and NULL pass through."""
    c = _col(c)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None
                else expr.when(c == old, F.lit(new)))
    return c if expr is None else expr.otherwise(c)


def recode_card_provider(c) -> Column:
    return recode(c, CARD_PROVIDER_RELABEL)


def keep_if_length(c, low: int, high: int) -> Column:
    """Keep the value when its text is ``low..high`` characters long, else NULL."""
    c = _col(c)
    return F.when(F.length(c.cast("string")).between(low, high), c)


def null_invalid_card(c) -> Column:
    return keep_if_length(c, *CARD_NUMBER_LENGTHS)


def phone_extension(c) -> Column:
    """Text after the first lower-case 'x' that has something after it; '' if none or NULL."""
    return F.coalesce(F.regexp_extract(_col(c), EXTENSION_PATTERN, 1), F.lit(""))


def phone_digits(c) -> Column:
    """The phone without its extension, reduced to Unicode decimal digits; NULL stays NULL."""
    without_ext = F.regexp_replace(_col(c), EXTENSION_CUT, "$1")
    return F.regexp_replace(without_ext, NON_DIGIT, "")


def normalize_phone(c) -> Column:
    """Format a phone by its digit count, then append ``' x '`` and the extension.

    10 digits give ``(NNN) NNN-NNNN``; 11 to 13 put the leading 1 to 3 digits after a '+'
    in front of that; any other count gives the bare digits. NULL stays NULL. Not
    idempotent, so it is applied once, to the raw value.
    """
    c = _col(c)
    digits = phone_digits(c)
    ext = phone_extension(c)
    n = F.length(digits)
    body = (F.when(n == 10, F.regexp_replace(digits, r"^(.{3})(.{3})(.{4})$", "($1) $2-$3"))
            .when(n.between(11, 13),
                  F.regexp_replace(digits, r"^(.+)(.{3})(.{3})(.{4})$", "+$1 ($2) $3-$4"))
            .otherwise(digits))
    suffix = F.when(ext != "", F.concat(F.lit(" x "), ext)).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(body, suffix))


def email_is_valid(c) -> Column:
    """True when the whole email matches :data:`EMAIL_PATTERN`; NULL gives NULL."""
    return _col(c).rlike(EMAIL_PATTERN)


def whole_dollars(c) -> Column:
    """Round to whole dollars, an exact half going to the even neighbour."""
    return F.bround(_col(c), 0).cast("long")


def trimmed_lower(c) -> Column:
    """Blanks trimmed at both ends and lower-cased: the comparison form of names and emails."""
    return F.lower(F.trim(_col(c)))
