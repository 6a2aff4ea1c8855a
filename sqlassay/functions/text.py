"""Unicode-aware text primitives. Spark's ``trim`` only removes ASCII spaces, and ``lower`` doesn't case-fold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlassay.functions.expressions import (
    ColumnOrName,
    any_of,
    as_column,
    built_once,
    let,
)

# Whitespace is Unicode White_Space plus the four information separators, matching Python's str.strip.
SPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
SPACE = f"[{SPACE_CHARS}]"
NON_SPACE = f"[^{SPACE_CHARS}]"
WORD_CHARS = r"\p{L}\p{N}_"
# Java lookbehind only steps by whole code points if the pattern contains one above U+FFFF, so include such a letter.
WORD_START = f"(?<![{WORD_CHARS}\U00020000])"
WORD_END = f"(?![{WORD_CHARS}])"

_DOTLESS_I = "ı"
_CHEROKEE_CAPITALS = "".join(map(chr, range(0x13A0, 0x13F6)))


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def find_all_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return an array of all matches of ``pattern``, or of one of its capture groups."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(text, f"(?s)^{SPACE}*+(.*{NON_SPACE})?", 1)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only whitespace. The result is never null."""
    return ~null_to_empty(text).rlike(NON_SPACE)


def tokens(text: ColumnOrName) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return find_all_matches(text, f"{NON_SPACE}++")


def token_count(text: ColumnOrName) -> Column:
    return F.size(tokens(text))


def contains_any_word(text: ColumnOrName, words: Sequence[str]) -> Column:
    """Return whether the text contains any of the lower-case ``words`` as a whole word, ignoring case."""
    return contains_any_substring(text, words) & as_column(text).rlike(
        f"(?i){WORD_START}(?:{'|'.join(words)}){WORD_END}"
    )


def contains_any_substring(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Return whether the text contains any of the lower-case ``substrings``, ignoring case.

    This is much cheaper than a regex, so it is used as a pre-filter for one.
    """
    return let(F.lower(text), lambda lowered: any_of(map(lowered.contains, substrings)))


@built_once
def casefold(text: ColumnOrName) -> Column:
    """Apply full Unicode case folding: ``Straße`` and ``STRASSE`` both become ``strasse``.

    Upper-casing then lower-casing handles all but four cases: capital sharp s, dotless i (which is escaped during
    upper-casing), final sigma, and Cherokee (which folds to upper case).
    """
    escaped = _replace(_replace(_replace(text, "ẞ", "ß"), "~", "~0"), _DOTLESS_I, "~1")
    uppercased = _replace(_replace(F.upper(escaped), "~1", _DOTLESS_I), "~0", "~")
    folded = F.translate(
        F.lower(uppercased), "ς" + _CHEROKEE_CAPITALS.lower(), "σ" + _CHEROKEE_CAPITALS
    )
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(folded)


@built_once
def normalise_answer(text: ColumnOrName) -> Column:
    """Normalise an answer for comparison: case-fold, collapse whitespace and remove trailing semicolons."""

    def collapse_whitespace(answer: Column) -> Column:
        is_single_spaced = answer.rlike(r"^(?>[ -~]*)\z") & ~answer.contains("  ")
        return F.when(is_single_spaced, F.rtrim(answer)).otherwise(
            F.concat_ws(" ", tokens(answer))
        )

    return let(F.rtrim(strip(casefold(text)), F.lit(";")), collapse_whitespace)


def escape_quotes(text: ColumnOrName, quote: str) -> Column:
    """Escape ``quote`` for SQL by doubling it."""
    return _replace(text, quote, quote * 2)


def quote_identifier(name: ColumnOrName) -> Column:
    """Format a name as a double-quoted SQL identifier."""
    return F.concat(F.lit('"'), escape_quotes(name, '"'), F.lit('"'))


def digest(*texts: ColumnOrName) -> Column:
    """Hash a tuple of strings to a 32-byte SHA-256 key, to shuffle in their place. Null and '' hash differently.

    The coalesce fallback is never used. It marks the digest as non-nullable; otherwise a join on it would compute it a
    second time just to filter out nulls.
    """
    return F.coalesce(F.unhex(F.sha2(F.to_json(F.array(*texts)), 256)), F.lit(b""))


def shuffle_key(row_id: ColumnOrName, seed: int) -> Column:
    """Return a deterministic pseudo-random sort key that is independent of partitioning and row order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), as_column(row_id).cast("string")))


def _replace(text: ColumnOrName, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
