"""Text rules as native Spark column expressions.

Everything here compiles to JVM expressions (regex, translate, array
functions), so it stays inside whole-stage code generation and never
ships rows to Python.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() reports as white space: the set
# that str.strip() and str.split() use (ASCII blanks, the information
# separators U+001C-U+001F, NEL, no-break space, the Unicode space
# separators, and the line and paragraph separators). All lie below U+3001.
WHITESPACE_CHARS = "".join(chr(cp) for cp in range(0x3001) if chr(cp).isspace())

# Words dropped from name token sets: French and English articles,
# prepositions and unit words.
STOPWORDS = (
    "de", "du", "des", "la", "le", "les", "au", "aux", "et", "en",
    "avec", "a", "d", "the", "of", "g", "kg", "ml", "l",
)

MIN_TOKEN_LETTERS = 3


def _escape(ch: str) -> str:
    return "\\x{%X}" % ord(ch)


WS_CLASS = "[" + "".join(_escape(c) for c in WHITESPACE_CHARS) + "]"
NON_WS_CLASS = "[^" + "".join(_escape(c) for c in WHITESPACE_CHARS) + "]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (like str.strip())."""
    # btrim with a character set is a plain code-point loop, far cheaper than a regex.
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def first_token(col: Column) -> Column:
    """First white-space separated token of an already stripped text, '' if none."""
    return F.regexp_extract(col, f"^{NON_WS_CLASS}*", 0)


@functools.lru_cache(maxsize=1)
def ascii_projection() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Per code point, the ASCII characters left after NFKD decomposition.

    Returns (single_src, single_dst, multi): characters whose projection is
    one ASCII character map through ``translate``; characters projecting to
    several ASCII characters are listed as (char, projection) pairs. Code
    points with no ASCII projection are absent and are removed later with
    all other non-ASCII text. Derived from the Unicode database of the
    running Python, so the rule, not a hand-made list, defines the table.
    """
    src, dst, multi = [], [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFKD", ch)
        if decomposed == ch:
            continue
        proj = "".join(x for x in decomposed if ord(x) < 0x80)
        if not proj:
            continue
        if len(proj) == 1:
            src.append(ch)
            dst.append(proj)
        elif any(x.isalpha() for x in proj):
            multi.append((ch, proj))
        else:
            # Only separators (digits, punctuation): one separator is equivalent.
            src.append(ch)
            dst.append(" ")
    return "".join(src), "".join(dst), tuple(multi)


def ascii_fold(col: Column) -> Column:
    """NFKD-decompose and keep only ASCII: accents vanish, 'œ' and 'ß' vanish entirely."""
    src, dst, multi = ascii_projection()
    folded = F.translate(col, src, dst)
    # Guard: only texts holding such a character (rare) are taken apart.
    # Deleting them with translate and comparing lengths is one hash lookup per
    # character, far cheaper than a regex class of a few hundred code points.
    holds_multi = F.length(F.translate(folded, "".join(ch for ch, _ in multi), "")) < F.length(folded)
    # One literal holds the whole table, so that the expression stays small however often it is used.
    table = F.str_to_map(F.lit("\u0001".join(f"{ch}\u0002{proj}" for ch, proj in multi)), F.lit("\u0001"), F.lit("\u0002"))
    characters = F.regexp_extract_all(folded, F.lit("(?s)."), 0)
    expanded = F.array_join(F.transform(characters, lambda c: F.coalesce(F.try_element_at(table, c), c)), "")
    folded = F.when(holds_multi, expanded).otherwise(folded)
    return F.regexp_replace(folded, "[^\\x00-\\x7F]", "")


def name_tokens(col: Column) -> Column:
    """Sorted distinct set of meaningful Latin word tokens of a name; NULL for NULL."""
    lowered = F.lower(ascii_fold(col))
    words = F.regexp_extract_all(lowered, F.lit("[a-z]{%d,}" % MIN_TOKEN_LETTERS), 0)
    stop = F.array(*[F.lit(w) for w in STOPWORDS])
    return F.array_sort(F.array_except(words, stop))


def empty_if_null(tokens: Column) -> Column:
    return F.coalesce(tokens, F.array().cast("array<string>"))


def tokens_conflict(left_tokens: Column, right_tokens: Column) -> Column:
    """True when both token sets are non-empty and share no token; NULL sets count as empty."""
    a = empty_if_null(left_tokens)
    b = empty_if_null(right_tokens)
    return (F.size(a) > 0) & (F.size(b) > 0) & ~F.arrays_overlap(a, b)


def names_conflict(left_name: Column, right_name: Column) -> Column:
    return tokens_conflict(name_tokens(left_name), name_tokens(right_name))


def formula_safe(col: Column) -> Column:
    """Prefix an apostrophe when a text, after leading white space, starts like a spreadsheet formula."""
    return F.regexp_replace(col, f"^(?={WS_CLASS}*[=+\\-@])", "'")
