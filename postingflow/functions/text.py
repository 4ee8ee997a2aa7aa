"""String expressions shared by all rules."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    contains,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from postingflow.functions.columns import any_of, case_when, is_true

# Any character except Unicode whitespace and the separators U+001C to U+001F.
_NON_WHITESPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` removes only plain spaces."""
    return regexp_extract(text, f"(?s){_NON_WHITESPACE}(?:.*{_NON_WHITESPACE})?", 0)


def fold(text: Column) -> Column:
    """Strip and lowercase `text`, normalizing names for comparison across feeds."""
    return lower(strip(text))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def default_if_empty(text: Column, fallback: Column) -> Column:
    """Return `text`, or `fallback` if it is null or empty."""
    return when(text != "", text).otherwise(fallback)


def is_non_empty(text: Column) -> Column:
    """Check that `text` is neither null nor empty. Whitespace-only strings count as non-empty."""
    return text.isNotNull() & (text != "")


def contains_any(lower_text: Column, phrases: Iterable[str]) -> Column:
    """Check whether already lowercased text contains any of the literal phrases; false for null."""
    return is_true(
        any_of(contains(lower_text, lit(phrase.lower())) for phrase in phrases)
    )


class PrefilteredPattern(NamedTuple):
    """An expensive regex with a substring prefilter. Every matching text must contain one of the literal `cues`.

    A regex tries its alternatives at each position, so checking the cues first skips that work for most texts.
    The text expression is referenced once per cue, so it should be a plain column.
    """

    pattern: str
    cues: Sequence[str]

    def may_match(self, text: Column) -> Column:
        """Check whether `text` contains any of the `cues`."""
        return any_of(text.contains(cue) for cue in self.cues)

    def matches(self, text: Column) -> Column:
        """Check whether the pattern matches anywhere in `text`."""
        return self.may_match(text) & text.rlike(self.pattern)

    def replaced(self, text: Column, replacement: str) -> Column:
        """Return `text` with every match replaced."""
        return when(
            self.may_match(text), regexp_replace(text, self.pattern, replacement)
        ).otherwise(text)


def first_matching_label(
    lower_text: Column,
    phrases_by_label: Mapping[str, Iterable[str]],
    default: str | None,
) -> Column:
    """Return the first label with a phrase that occurs in the already lowercased text, or `default`."""
    cases = (
        (contains_any(lower_text, phrases), label)
        for label, phrases in phrases_by_label.items()
    )
    return case_when(cases, default).cast("string")


def title_case(text: Column) -> Column:
    """Capitalize every run of letters, e.g. 'ab-cd2go' becomes 'Ab-Cd2Go'."""
    segments = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def split_sentences(text: Column) -> Column:
    """Split plain text at line breaks and after sentence-ending punctuation, dropping empty strings."""
    return array_remove(
        split(regexp_replace(text, r"([.!?;])\h++|(。)\h*+", "$1$2\n"), "\n"), ""
    )


def words(lower_text: Column) -> Column:
    """Tokenize text into runs of Unicode letters and digits."""
    return regexp_extract_all(lower_text, lit(r"[\p{L}\p{N}]++"), 0)
