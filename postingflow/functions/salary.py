"""Parse amounts and currencies from free-text salaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    format_string,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from postingflow.functions.columns import any_of, case_when, is_true
from postingflow.functions.text import null_to_empty

# Case-sensitive symbols and codes for each currency, in order of precedence.
CURRENCY_MARKERS = {"GBP": ("£", "GBP"), "EUR": ("€", "EUR"), "CAD": ("CAD",)}
DEFAULT_CURRENCY = "USD"

# Number suffixes, in the order they are expanded.
SUFFIX_MULTIPLIERS = {"k": 1_000, "K": 1_000, "m": 1_000_000, "M": 1_000_000}

# Amounts outside this range are not treated as annual salaries.
MIN_ANNUAL_SALARY = 10_000
MAX_ANNUAL_SALARY = 1_000_000


def _strip_separators(salary: Column) -> Column:
    return translate(null_to_empty(salary), ", ", "")


def _expand_suffix(text: Column, suffix: str, multiplier: int) -> Column:
    """Expand every number ending in `suffix`. Commas are already stripped from `text`, so they are safe delimiters."""

    def expand_number(number: Column) -> Column:
        product = least(number.cast("double") * multiplier, lit(1e300))
        return when(
            product < 1e18, product.try_cast("bigint").cast("string")
        ).otherwise(format_string("%.0f", product))

    parts = split(
        regexp_replace(text, rf"(?<![0-9])([0-9]++\.?+[0-9]*+){suffix}", ",$1,"), ","
    )
    expanded = transform(
        parts,
        lambda part, index: when(index % 2 == 1, expand_number(part)).otherwise(part),
    )
    return array_join(expanded, "")


def extract_salary_amounts(salary: Column) -> Column:
    """Extract all plausible annual amounts from the text as an array of doubles.

    Currencies and pay periods are never converted, and a suffix applies only to the number it
    follows: '80-100k' yields the single amount 100000.
    """
    cleaned = expanded = _strip_separators(salary)
    for suffix, multiplier in SUFFIX_MULTIPLIERS.items():
        expanded = _expand_suffix(expanded, suffix, multiplier)
    text = when(
        cleaned.rlike(f"[0-9.][{''.join(SUFFIX_MULTIPLIERS)}]"), expanded
    ).otherwise(cleaned)
    numbers = regexp_extract_all(text, lit("[0-9]+"), 0).cast("array<double>")
    return F.filter(
        numbers, lambda number: number.between(MIN_ANNUAL_SALARY, MAX_ANNUAL_SALARY)
    )


def salary_currency(salary: Column) -> Column:
    """Detect the salary's currency, defaulting to USD if the text is null or has no currency marker."""
    cleaned = _strip_separators(salary)
    cases = (
        (any_of(map(cleaned.contains, markers)), currency)
        for currency, markers in CURRENCY_MARKERS.items()
    )
    return case_when(cases, DEFAULT_CURRENCY)


def has_salary(salary_min: Column, salary_max: Column) -> Column:
    """Check whether both salary bounds are present. Zero is treated as missing."""
    return is_true((salary_min != 0) & (salary_max != 0))


def midpoint(salary_min: Column, salary_max: Column) -> Column:
    """Return the midpoint of the range if both bounds are positive, otherwise null."""
    return when((salary_min > 0) & (salary_max > 0), (salary_min + salary_max) / 2)


def usd_midpoint(salary_min: Column, salary_max: Column, currency: Column) -> Column:
    """Return the `midpoint` of the range if the currency is USD, otherwise null."""
    return when(currency == "USD", midpoint(salary_min, salary_max))
