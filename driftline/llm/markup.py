"""Column expressions for parsing HTML and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

_BOILERPLATE = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside|template)\b.*?(?:</\1\s*>|\z)"
_TAG_OR_ENTITY = r"</?[a-zA-Z!][^<>]*+>|&#?\w{1,10};"
_LANGUAGE_CODE = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_ROOT_LANGUAGE = rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_CODE}"
_META_LANGUAGE = (
    rf"(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent{_LANGUAGE_CODE}"
)
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# Common second-level public suffixes under country-code TLDs, as in example.co.uk.
_TWO_LEVEL_SUFFIX = r"^(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"


def extract_visible_text(html: Column) -> Column:
    """Strip tags, entities and boilerplate such as scripts, navigation and footers from HTML."""
    return regexp_replace(regexp_replace(html, _BOILERPLATE, " "), _TAG_OR_ENTITY, " ")


def declared_language(html: Column) -> Column:
    """Return the root element's language code, falling back to the content-language meta tag, then to null."""
    return lower(
        coalesce(
            _extract_or_null(html, _ROOT_LANGUAGE),
            _extract_or_null(html, _META_LANGUAGE),
        )
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname, or null if there is none."""
    return _extract_or_null(lower(url), _HOST)


def extract_domain(host: Column) -> Column:
    """Return the registrable domain of a host."""
    last_two_labels = substring_index(host, ".", -2)
    return when(
        last_two_labels.rlike(_TWO_LEVEL_SUFFIX), substring_index(host, ".", -3)
    ).otherwise(last_two_labels)


def extract_tld(host: Column) -> Column:
    return substring_index(host, ".", -1)


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
