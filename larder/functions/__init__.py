"""Column expressions: card, phone and email cleaning and validation."""

from larder.functions.cleaning import (
    email_is_valid,
    keep_if_length,
    normalize_phone,
    null_invalid_card,
    phone_digits,
    phone_extension,
    recode,
    recode_card_provider,
    trimmed_lower,
    whole_dollars,
)

__all__ = [
    "email_is_valid", "keep_if_length", "normalize_phone", "null_invalid_card", "phone_digits",
    "phone_extension", "recode", "recode_card_provider", "trimmed_lower", "whole_dollars",
]
