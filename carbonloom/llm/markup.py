"""Extraction of language signals from web pages: visible text, declared language and host."""

from pyspark.sql import DataFrame

from carbonloom.llm.rows import unwrap, wrap

# Scripts, styles, comments and site-wide boilerplate such as menus and footers.
_BOILERPLATE_PATTERN = (
    r"<(script|style|nav|footer|aside)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)"
)
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*+>|&#?\w{1,8};"

_LANG_ATTRIBUTE_PATTERN = (
    r"(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+[\x22\x27]?([a-z]{2,3})\b"
)
_LANG_META_PATTERN = (
    r"(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*+=\W{0,2}([a-z]{2,3})\b"
)


def parse_html_pages(pages: DataFrame) -> DataFrame:
    """Add ``text``, the ``declared`` language and the ``host``, from ``html`` and ``url``.

    Each is null if its source column is null or lacks the value. Malformed HTML is parsed on a
    best-effort basis.
    """
    lang_patterns = (_LANG_ATTRIBUTE_PATTERN, _LANG_META_PATTERN)
    lang_exprs = (
        f"nullif(regexp_extract(html, r'{pattern}'), '')" for pattern in lang_patterns
    )
    parsed = wrap(
        pages,
        text=f"regexp_replace(html, r'(?is)(?=[<&])(?:{_BOILERPLATE_PATTERN}|{_TAG_OR_ENTITY_PATTERN})', ' ')",
        declared=f"coalesce({', '.join(lang_exprs)})",
        host=r"nullif(regexp_extract(url, r'^(?:\w+:)?//(?:[^/?#@]*+@)?([^/?#:]++)'), '')",
    )
    return unwrap(parsed, text="text", declared="declared", host="host")
