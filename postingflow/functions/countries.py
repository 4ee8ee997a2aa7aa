"""Extract country mentions from text as ISO 3166-1 alpha-2 codes."""

import json
import re
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_union,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
)

from postingflow.functions.text import null_to_empty

# Common aliases that supplement the Java runtime's country display names.
_COUNTRY_ALIASES = {
    "AE": ("uae", "u.a.e"),
    "BA": ("bosnia",),
    "CD": (
        "democratic republic of the congo",
        "democratic republic of congo",
        "dr congo",
        "drc",
    ),
    "CG": ("republic of the congo", "congo"),
    "CI": ("ivory coast",),
    "CV": ("cabo verde", "cape verde"),
    "CZ": ("czechia", "czech republic"),
    "GB": (
        "uk",
        "u.k",
        "great britain",
        "britain",
        "england",
        "scotland",
        "wales",
        "northern ireland",
    ),
    "KR": ("korea", "republic of korea"),
    "MM": ("burma",),
    "MO": ("macau",),
    "NL": ("holland",),
    "PS": ("palestine",),
    "RU": ("russian federation",),
    "SZ": ("swaziland",),
    "TL": ("east timor",),
    "TR": ("turkey", "türkiye"),
    "US": ("united states of america", "usa", "u.s.a", "u.s", "the us"),
    "VA": ("vatican",),
    "VN": ("viet nam",),
}

# Place names that contain a country name but do not refer to that country.
_FALSE_POSITIVE_NAMES = (
    "new mexico",
    "new jersey",
    "jersey city",
    "new england",
    "new south wales",
    "atlanta, georgia",
    "state of georgia",
)

# Ambiguous country codes: in a location, these usually mean a region or time zone, or a state when they follow a city.
_EXCLUDED_CODES = ("NA", "EST", "ET", "AND")
_STATE_AFTER_CITY = (
    r"(?<=\p{Ll})(?<!(?i:remote)), ?(?:AL|AR|AZ|CA|CO|DE|GA|ID|IL|IN|KY|LA|MA|MD|ME|MN|MO|MS|MT|NC|NE|NL|PA|PE|SC|SD|SK"
    r"|TN|VA)\b"
)
_FIELD_DELIMITER = r"(?i)[^\p{L} .]|\.\z|\b(?:or|and|remote|only|based)\b"


def _name_variants(name: str) -> set[str]:
    """Return lowercase variants of a name, with and without abbreviations expanded and accents removed."""
    normalized = re.sub(r" \(.*?\)| sar china$", "", name.lower()).replace("’", "'")
    expanded = normalized.replace("&", "and").replace(" - ", "-")
    variants = {
        normalized,
        expanded,
        *(expanded.replace("st. ", prefix) for prefix in ("saint ", "st ")),
    }
    return variants | {
        unicodedata.normalize("NFKD", variant).encode("ascii", "ignore").decode()
        for variant in variants
    }


def _lookup_codes(keys: Column, codes: Mapping[str, str | None]) -> Column:
    lookup_map = from_json(lit(json.dumps(codes)), "map<string,string>")
    return array_compact(transform(keys, lambda key: try_element_at(lookup_map, key)))


@dataclass(frozen=True)
class Gazetteer:
    """Country code lookup by lowercase name or two- or three-letter abbreviation. False positives map to None."""

    names: Mapping[str, str | None]
    abbreviations: Mapping[str, str]

    def named_in(self, text: Column) -> Column:
        """Extract codes for the countries named in free text, preferring the longest match and ignoring time zones."""
        name_alternation = "|".join(
            map(re.escape, sorted(self.names, key=lambda name: (-len(name), name)))
        )
        pattern = (
            rf"(?<![\p{{L}}.])({name_alternation})(?!\p{{L}}|\.\p{{L}})"
            r"(?!\.?(?: (?:standard|business|working|office|eastern|central|pacific))? (?:time|hours|timezones?)\b)"
        )
        # Rewrite "US" before lowercasing: only its case or a preceding "the" distinguishes it from the pronoun "us".
        lower_text = translate(
            lower(regexp_replace(null_to_empty(text), r"\bUS\b", "USA")), "’", "'"
        )
        return _lookup_codes(
            regexp_extract_all(lower_text, lit(pattern), 1), self.names
        )

    def of_location(self, location: Column) -> Column:
        """Extract sorted, distinct country codes from a location. Abbreviations match only as standalone fields."""
        normalized = regexp_replace(null_to_empty(location), r"(?U)\s++", " ")
        fields = split(
            regexp_replace(normalized, _STATE_AFTER_CITY, ""), _FIELD_DELIMITER
        )
        abbreviation_matches = _lookup_codes(
            transform(fields, lambda field: upper(trim(field))), self.abbreviations
        )
        return sort_array(array_union(self.named_in(normalized), abbreviation_matches))


@cache
def world(spark: SparkSession) -> Gazetteer:
    """Build a gazetteer of all countries from the English names and ISO codes in the Java runtime's locale data."""
    locale = spark._jvm.java.util.Locale
    names = dict.fromkeys(_FALSE_POSITIVE_NAMES)
    abbreviations = {}
    for code in locale.getISOCountries():
        country = locale.forLanguageTag(f"und-{code}")
        for name in (
            country.getDisplayCountry(locale.ENGLISH),
            *_COUNTRY_ALIASES.get(code, ()),
        ):
            names |= dict.fromkeys(_name_variants(name), code)
        abbreviations |= {
            abbr: code
            for abbr in (code, country.getISO3Country())
            if abbr not in _EXCLUDED_CODES
        }
    return Gazetteer(names, abbreviations)
