"""Encoding options for business features."""

from __future__ import annotations

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Encoding:
    """Feature encoding options, each of which overrides one quirk of the default encoding.

    A model must be scored with the encoding that it was trained with.

    Attributes:
        real_hours: Parse 8:30 as 8.5 instead of 8.3.
        unbiased_opening_fill: Impute missing opening times with the mean of the non-null values.
            By default their sum is divided by the total number of businesses.
        first_closing_wins: Break ties between a business's most frequent closing times by taking
            the first one listed. The default tie-break does not depend on entry order.
        trim_categories: Trim whitespace so that a category matches at any list position. By
            default the space after a comma prevents a match, so usually only the first can match.
    """

    real_hours: bool = False
    unbiased_opening_fill: bool = False
    first_closing_wins: bool = False
    trim_categories: bool = False


DEFAULT_ENCODING = Encoding()
# The default encoding, plus one variant per option with only that option enabled.
VARIANTS = {
    "default": DEFAULT_ENCODING,
    **{option.name: Encoding(**{option.name: True}) for option in fields(Encoding)},
}
