"""Extract visible text from HTML fragments."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
)

from postingflow.functions.columns import let
from postingflow.functions.text import null_to_empty, strip

# Possessive quantifiers keep matching linear and avoid stack overflows on very long texts. As in a
# browser, unclosed markup extends to the end of the text.
_TAG_SUFFIX = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+(?:>|\z)"""
_MARKUP = "<(?:{})".format(
    "|".join(
        [
            r"!--.*?(?:-->|\z)",
            *(
                rf"{name}(?=[\s/>]){_TAG_SUFFIX}.*?(?:</{name}(?=[\s/>])[^>]*+>?|\z)"
                for name in ("script", "style")
            ),
            rf"/?[a-z]{_TAG_SUFFIX}",
            r"[/!?][^>]*+>?",
        ]
    )
)
_TEXT_SEGMENT = rf"(?is)(?:{_MARKUP})*+((?:[^<]++|<(?![a-z/!?]))*+)"

# The tag patterns consume only the leading '<', so matching fails fast at every other position.
_BLOCK_TAG = r"<(?i)(?=/?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section)[\s/>])"
_ITEM_TAG = r"<(?i)(?=(?:li|dd)[\s/>])"
_CELL_BOUNDARY = r"(?i):?</t[dh]>\s*+<t[dh]\b[^<>]*+>"
_HEADING_TAG = (
    r"<(?i)(?=(?:h[1-6]|dt|summary)[\s/>]"
    r"|(?:p|div|br)\b[^<>]*+>\s*+<(strong|b|u)\b[^<>]*+>[^<.]{1,80}+</\1>[\s:]*+<(?:/p|/div|br|ul|ol)\b)"
)

# Control characters that `outline_text` uses to prefix heading and list item lines.
HEADING, ITEM = "\x01", "\x02"

_ENTITY_OR_TEXT = r"&#?[A-Za-z0-9]++;|[^&]++|&"

# Entities used in escaped markup. Safe to replace first, as their decoded characters cannot be part of another entity.
_MARKUP_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"'}

# Spark map lookups are linear scans, so put the common, low code points first.
_NAMED_ENTITIES = {
    f"&{name}": text
    for name, text in sorted(html5.items(), key=lambda entry: max(entry[1]))
    if name.endswith(";")
}

# Browsers decode numeric references 128 to 159 as Windows-1252 instead of as control characters.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def _decode_code_point(code: Column) -> Column:
    is_scalar_value = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0")))
    return (
        when(code.between(128, 159), substr(lit(_WINDOWS_1252), code - 127, lit(1)))
        .when(is_scalar_value, decode(utf32, "UTF-32"))
        .otherwise("\ufffd")
    )


def _decode_token(token: Column) -> Column:
    code = coalesce(
        regexp_extract(token, r"^&#0*([0-9]{1,7});", 1).try_cast("int"),
        conv(regexp_extract(token, r"^&#[xX]0*(\p{XDigit}{1,6});", 1), 16, 10).try_cast(
            "int"
        ),
    )
    entity_map = from_json(lit(json.dumps(_NAMED_ENTITIES)), "map<string,string>")
    return (
        when(~(token.startswith("&") & token.endswith(";")), token)
        .when(
            token.rlike(r"^&#(?:[0-9]+|[xX]\p{XDigit}+);"),
            let(code, _decode_code_point),
        )
        .otherwise(coalesce(try_element_at(entity_map, token), token))
    )


def decode_entities(text: Column) -> Column:
    """Decode one level of named, decimal and hexadecimal entities. Unknown and unterminated ones are left unchanged."""
    unescaped = text
    for entity, character in _MARKUP_ENTITIES.items():
        unescaped = replace(unescaped, lit(entity), lit(character))
    tokens = regexp_extract_all(unescaped, lit(_ENTITY_OR_TEXT), 0)
    return when(
        text.contains("&"), array_join(transform(tokens, _decode_token), "")
    ).otherwise(text)


def _extract_text_segments(html: Column) -> Column:
    return regexp_extract_all(null_to_empty(html), lit(_TEXT_SEGMENT), 1)


def visible_text(html: Column) -> Column:
    """Remove tags, comments, scripts and styles, then decode, strip and join the text segments with single spaces.

    Entities are decoded after markup is removed, so '&lt;p&gt;' yields the text '<p>'. Null input yields ''.
    """
    segments = transform(
        _extract_text_segments(html), lambda segment: strip(decode_entities(segment))
    )
    return array_join(array_remove(segments, ""), " ")


def inline_text(html: Column) -> Column:
    """Extract text like `visible_text`, but without stripping or separating the segments. Intended for titles."""
    return array_join(transform(_extract_text_segments(html), decode_entities), "")


def _unescape_markup(html: Column) -> Column:
    """Unescape text that contains escaped tags but no real ones, since some boards double-escape their HTML."""
    return when(
        ~html.contains("<") & html.rlike("&lt;/?[A-Za-z]"), decode_entities(html)
    ).otherwise(html)


def block_text(html: Column) -> Column:
    """Extract visible text with one line per paragraph, heading and list item. Also handles escaped HTML."""
    return inline_text(regexp_replace(_unescape_markup(html), _BLOCK_TAG, "\n<"))


def outline_text(html: Column) -> Column:
    """Extract text like `block_text`, collapsing spaces, dropping blank lines and adding `HEADING` and `ITEM` markers.

    A short, fully bold paragraph also counts as a heading. If the markup has block elements, line
    breaks within a sentence become spaces. Table rows are rendered as 'label: value'.
    """
    markup = regexp_replace(
        regexp_replace(_unescape_markup(html), f"[{HEADING}{ITEM}]", ""),
        _CELL_BOUNDARY,
        ": ",
    )
    marked = regexp_replace(
        regexp_replace(markup, _HEADING_TAG, f"\f{HEADING}<"), _ITEM_TAG, f"\f{ITEM}<"
    )

    def normalize_lines(text: Column) -> Column:
        unwrapped = when(
            text.contains("\f"), regexp_replace(text, r"\r?\n(?!\h*+[-*•])", " ")
        ).otherwise(text)
        collapsed = regexp_replace(
            regexp_replace(unwrapped, r"\h(?:\h++|(?<! ))", " "), r" ?\v[\v ]*+", "\n"
        )
        return trim(regexp_replace(collapsed, rf"(?:([{HEADING}{ITEM}])\s*+)++", "$1"))

    return let(inline_text(regexp_replace(marked, _BLOCK_TAG, "\f<")), normalize_lines)
