"""Classify HTML elements as boilerplate or content from their class, id and role attributes."""

import re

NO_HINT, BOILERPLATE_HINT, CONTENT_HINT, MIXED_HINT = range(4)

# Attribute keywords for ads and notices, other boilerplate, and main content.
_AD_OR_NOTICE = re.compile(
    r"\bad(s|sby[a-z]+|box|slot|unit)?\b|advert|cookie|copyright|promo|sponsor"
)
_BOILERPLATE = re.compile(
    r"\b(top|side|foot|tags)\b|alert|banner|breadcrumb|comment|complementary|consent|contentinfo|"
    r"dialog|disclaimer|discussion|footer|gdpr|header|legal|login|masthead|menu|modal|nav|"
    r"newsletter|notice|pagination|popup|recommend|related|repl(y|ies)|respon(d|ses)|search|"
    r"shar(e|ing)|sidebar|signup|social|subscri|teaser|toolbar|widget"
)
_CONTENT = re.compile(r"article|body|content\b|entry|main|post|prose|story|text")

# Names such as has-comments or tag-social describe an element's state or topic, not its purpose.
_QUALIFIER = re.compile(r"(?<!\S)(has|no|with|without|tag|category)[-_]\S*")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_NON_LETTERS = re.compile("[^a-z]+")


def hint(attr_values: str) -> int:
    """Classify an element's attribute values as boilerplate, content, both or neither."""
    words = _normalise_names(attr_values)
    is_boilerplate = bool(_AD_OR_NOTICE.search(words) or _BOILERPLATE.search(words))
    return BOILERPLATE_HINT * is_boilerplate + CONTENT_HINT * bool(
        _CONTENT.search(words)
    )


def is_ad_or_notice(attr_values: str) -> bool:
    """Return whether attribute values suggest an ad or notice, which can appear in body text."""
    return bool(attr_values and _AD_OR_NOTICE.search(_normalise_names(attr_values)))


def _normalise_names(attr_values: str) -> str:
    hyphenated = _CAMEL_CASE_BOUNDARY.sub("-", attr_values).lower()
    return _NON_LETTERS.sub(" ", _QUALIFIER.sub("", hyphenated))
