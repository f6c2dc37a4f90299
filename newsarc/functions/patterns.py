"""Search patterns built from topic terms.

Three matching modes are supported:

* ``ascii`` (default): each term is a Java regular expression, searched anywhere,
  ignoring case for ASCII letters only (``(?i)``).
* ``unicode``: the same, ignoring case in every script (``(?iu)``).
* ``literal``: each term is literal text (no pattern characters), found anywhere;
  ASCII letters compare without case.
* ``whole_words``: each term is literal text that must stand between characters that
  are not Unicode letters or digits; ASCII letters compare without case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("ascii", "unicode", "literal", "whole_words")

_PREFIX = {"ascii": "(?i)", "unicode": "(?iu)", "literal": "(?i)", "whole_words": "(?i)"}


def quote_literal(term: Column) -> Column:
    r"""Quote a term so a Java regex reads it literally (``\Q...\E``, with ``\E`` escaped)."""
    return F.concat(F.lit(r"\Q"), F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def term_alternative(term: Column, mode: str = "ascii") -> Column:
    """One term as a parenthesised alternative of the language pattern."""
    if mode == "whole_words":
        return F.concat(F.lit(r"(?<![\p{L}\p{N}])("), quote_literal(term), F.lit(r")(?![\p{L}\p{N}])"))
    if mode == "literal":
        return F.concat(F.lit("("), quote_literal(term), F.lit(")"))
    return F.concat(F.lit("("), term, F.lit(")"))


def language_pattern(terms: Column, mode: str = "ascii") -> Column:
    """``array<string>`` of terms -> one pattern: the mode's flags, then ``(t1)|(t2)|...``."""
    if mode not in MODES:
        raise ValueError(f"unknown matching mode {mode!r}; use one of {MODES}")
    alts = F.transform(terms, lambda t: term_alternative(t, mode))
    return F.concat(F.lit(_PREFIX[mode]), F.array_join(alts, "|"))


# Characters with a meaning in Java regular expressions, and quantifiers.
_SPECIAL = set("\\^$.|?*+()[]{}")
_QUANTIFIERS = set("?*+{")


def _literal_prefix(term: str, mode: str) -> str:
    """The leading characters that every match of the term must start with."""
    if mode in ("whole_words", "literal"):
        return term
    if "|" in term:
        return ""
    out = []
    for i, ch in enumerate(term):
        if ch in _SPECIAL or (i + 1 < len(term) and term[i + 1] in _QUANTIFIERS):
            break
        out.append(ch)
    return "".join(out)


def _char_class(chars) -> str:
    return "[" + "".join("\\" + c if c in "\\^-[]&" else c for c in sorted(set(chars))) + "]"


def guarded_pattern(terms: list[str], mode: str = "ascii", guard_len: int = 3) -> str:
    """A pattern that matches exactly when :func:`language_pattern` does, but faster.

    Java tries every alternative at every position of the text.  Terms whose first
    ``guard_len`` characters are literal are grouped behind a lookahead of
    character classes built from those characters; the lookahead is a necessary
    condition for any of them to match, so the alternation runs only at candidate
    positions.  The other terms stay plain alternatives.  Whether the text contains
    a match is unchanged (the search only asks whether one exists).
    """
    if mode not in MODES:
        raise ValueError(f"unknown matching mode {mode!r}; use one of {MODES}")
    def alt(t):
        quoted = "\\Q" + t.replace("\\E", "\\E\\\\E\\Q") + "\\E"
        if mode == "whole_words":
            return "(?<![\\p{L}\\p{N}])(" + quoted + ")(?![\\p{L}\\p{N}])"
        if mode == "literal":
            return "(" + quoted + ")"
        return "(" + t + ")"
    prefixes = {t: _literal_prefix(t, mode) for t in terms}
    # Java finds a capital sharp s for the small one, but not in a class of characters.
    guarded = [t for t in terms if len(prefixes[t]) >= guard_len and not (mode == "unicode" and "ß" in prefixes[t][:guard_len])]
    plain = [t for t in terms if t not in guarded]
    parts = []
    if guarded:
        look = "".join(_char_class(prefixes[t][i] for t in guarded) for i in range(guard_len))
        if mode == "whole_words":
            look = "(?<![\\p{L}\\p{N}])" + look
        parts.append("(?=" + look + ")(?:" + "|".join(alt(t) for t in guarded) + ")")
    parts += [alt(t) for t in plain]
    return _PREFIX[mode] + "(?:" + "|".join(parts) + ")"
