"""Column expressions over post text: HTML to text, entities, tokens, code, links.

Everything but entity decoding is a built-in JVM expression that stays inside
whole-stage code generation. Entity decoding needs the full HTML5 entity table,
which Spark lacks, so it runs as an Arrow UDF over the standard
library's ``html.unescape``; values without ``&`` pass through untouched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from corpusmill.functions import entities

# Elements removed with their content: comments, scripts and styles.
# Patterns with several forms share their first "<", so that other characters are tried once and not once a form.
DROP_ELEMENTS = r"(?is)<(?:!--.*?-->|script\b.*?</script>|style\b.*?</style>)"
# Tags that end a line: <br> and the closing tags of block elements.
LINE_BREAKS = r"(?i)<(?:br\s*/?|/(?:p|div|li|pre|blockquote|h[1-6]|tr|title))>"
# Any other tag: '<' then a letter, '/' or '!', through the next '>'.
ANY_TAG = r"<[A-Za-z/!][^>]*>"
# A code block: the content between <pre><code> and the next </code></pre>.
CODE_BLOCK = r"(?is)<pre><code>(.*?)</code></pre>"
# The href value of an <a> tag.
ANCHOR_HREF = r"""(?is)<a\s[^>]*?\bhref\s*=\s*["']([^"']*)["']"""
# A URL whose path is /questions/{digits}, optionally followed by more path;
# any scheme and host, optional query and fragment.
QUESTION_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?/questions/([0-9]+)(?:/[^?#]*)?(?:[?#].*)?$"
# Tokens: maximal runs of Unicode letters, digits and underscore.
TOKEN = r"[\p{L}\p{N}_]+"
BETWEEN_TOKENS = r"[^\p{L}\p{N}_]+"


# Marked nondeterministic only to stop the optimizer from copying the call (and
# the regular expressions feeding it) into pushed-down filters; it is pure.
_unescape = F.arrow_udf(entities.unescape_texts, StringType()).asNondeterministic()


def decode_entities(col: Column | str) -> Column:
    """Decode HTML entities (named and numeric) exactly once; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return _unescape(c)


def strip_tags(col: Column | str) -> Column:
    """The tag-removal part of :func:`html_to_text`, without entity decoding."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(c, DROP_ELEMENTS, "")
    c = F.regexp_replace(c, LINE_BREAKS, "\n")
    return F.regexp_replace(c, ANY_TAG, "")


def html_to_text(col: Column | str) -> Column:
    """Plain text of an HTML fragment, keeping code indentation.

    Comments, scripts and styles go with their content; ``<br>`` and block
    closings become newlines; other tags are dropped; entities are decoded once
    (after the tags, or ``List&lt;int&gt;`` would lose its type argument);
    leading and trailing newlines are stripped. Null stays null.
    """
    return F.btrim(decode_entities(strip_tags(col)), F.lit("\n"))


def tokens(col: Column | str) -> Column:
    """Lower-cased tokens: maximal runs of Unicode letters, digits and underscore."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN), 0)


def token_passages(col: Column | str, size: int) -> Column:
    """The :func:`tokens` of a text in passages of ``size``, each joined by single spaces; a text without tokens has none.

    Whole Arrow columns are cut at once, as an object for every token costs more than finding it.
    """

    @F.arrow_udf("array<string>")
    def passages(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), 1_000):
            spaced = pc.replace_substring_regex(pc.fill_null(texts[at : at + 1_000], ""), BETWEEN_TOKENS, " ")
            words = pc.split_pattern(pc.utf8_trim(spaced, " "), " ")
            counts = words.value_lengths().to_numpy()
            ends = np.cumsum(counts)
            # Without tokens a single empty word is left, which joins to an empty passage.
            cuts = -(-counts // size)
            last = np.cumsum(cuts)
            nth = np.arange(last[-1]) - np.repeat(last - cuts, cuts)
            begins = np.repeat(ends - counts, cuts) + nth * size
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(begins, ends[-1]), "int32"), words.flatten()), " ")
            parts.append(pa.ListArray.from_arrays(pa.array(np.append(0, last), "int32"), joined))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))

    c = F.col(col) if isinstance(col, str) else col
    return F.filter(passages(F.lower(c)), lambda p: p != "")


def code_blocks(col: Column | str) -> Column:
    """The raw contents of ``<pre><code>`` blocks, in order of appearance."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(CODE_BLOCK), 1)


def anchor_hrefs(col: Column | str) -> Column:
    """The href values of ``<a>`` tags, in order of appearance."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(ANCHOR_HREF), 1)


def linked_question_id(href: Column) -> Column:
    """The question id a URL points to, or null when it is not a question URL."""
    digits = F.regexp_extract(href, QUESTION_URL, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def normalize_whitespace(col: Column) -> Column:
    """Runs of white space collapsed to one space, then trimmed."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def plain_corpus_text(*cols: str) -> Column:
    """Plain text of several HTML columns joined by newlines, null parts skipped."""
    return F.concat_ws("\n", *[html_to_text(c) for c in cols])
