"""Normalized match keys for inconsistently entered text.

Each function returns a plain string, so matching on it is an ordinary hash join or hash
aggregation, and the key can be stored or hashed.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from itertools import filterfalse

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hangul syllables decompose arithmetically into a leading consonant, a vowel and an optional final.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_LEADING = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_FINALS = range(0x11A8, 0x11C3)


@cache
def _build_unaccent_map() -> dict[str, str]:
    """Map non-Hangul characters to their NFD form without combining marks, where it differs."""
    affected_chars = [
        character
        for character in map(chr, range(sys.maxunicode + 1))
        if _is_combining_mark(character)
        or not unicodedata.is_normalized("NFD", character)
        if ord(character) not in _HANGUL_SYLLABLES
    ]
    decomposed = {
        character: unicodedata.normalize("NFD", character)
        for character in affected_chars
    }
    return {
        char: "".join(filterfalse(_is_combining_mark, nfd))
        for char, nfd in decomposed.items()
    }


def _is_combining_mark(character: str) -> bool:
    return unicodedata.category(character)[0] == "M"


def _fold_case_and_accents(text: Column, keep: str = "") -> Column:
    replacements = {
        char: base for char, base in _build_unaccent_map().items() if char not in keep
    }
    one_to_one = {char: base for char, base in replacements.items() if len(base) == 1}
    marks = [char for char, base in replacements.items() if not base]
    unaccented = _decompose_hangul(text)
    for char in sorted(replacements.keys() - {*one_to_one, *marks}):
        unaccented = F.replace(unaccented, F.lit(char), F.lit(replacements[char]))
    unaccented = F.translate(
        unaccented, "".join([*one_to_one, *marks]), "".join(one_to_one.values())
    )
    return F.lower(
        F.when(F.octet_length(text) == F.length(text), text).otherwise(unaccented)
    )


def _decompose_hangul(text: Column) -> Column:
    def get_jamo(code_points: range, index: Column) -> Column:
        return F.substr(
            F.lit("".join(map(chr, code_points))), index.cast("int") + 1, F.lit(1)
        )

    def decompose_syllable(character: Column) -> Column:
        index = F.ascii(character) - _HANGUL_SYLLABLES.start
        num_finals = len(_FINALS) + 1
        jamo = F.concat_ws(
            "",
            get_jamo(_LEADING, index / (num_finals * len(_VOWELS))),
            get_jamo(_VOWELS, index / num_finals % len(_VOWELS)),
            F.when(index % num_finals > 0, get_jamo(_FINALS, index % num_finals - 1)),
        )
        return F.when(index.between(0, len(_HANGUL_SYLLABLES) - 1), jamo).otherwise(
            character
        )

    has_syllable = text.rlike(
        f"[{chr(_HANGUL_SYLLABLES[0])}-{chr(_HANGUL_SYLLABLES[-1])}]"
    )
    decomposed = F.array_join(F.transform(F.split(text, ""), decompose_syllable), "")
    return F.when(has_syllable, decomposed).otherwise(text)


def folded(text: Column) -> Column:
    """Lowercase text and strip accents, so ñ matches n and composed forms match decomposed.

    Whitespace and punctuation are preserved.
    """
    return _fold_case_and_accents(text)


def folded_spanish(text: Column) -> Column:
    """Lowercase text and strip accents and trailing spaces, keeping ñ distinct from n."""
    composed = F.rtrim(text)
    for letter in "nN":
        composed = F.replace(
            composed, F.lit(letter + "\N{COMBINING TILDE}"), F.lit("ñ")
        )
    return _fold_case_and_accents(composed, keep="ñÑ")


def plain_name(text: Column) -> Column:
    """Fold case and accents, then keep only a-z and 0-9 to ignore spacing and punctuation."""
    return F.regexp_replace(folded(text), "[^a-z0-9]+", "")


def person_name(
    full_name: Column, paternal: Column, maternal: Column, given_name: Column
) -> Column:
    """Return the full name, falling back to both surnames and the given name joined by spaces.

    Only the maternal surname is optional: the fallback is null if either other part is null.
    """
    space = F.lit(" ")
    joined = F.concat(
        paternal, space, F.coalesce(maternal, F.lit("")), space, given_name
    )
    return F.coalesce(full_name, joined)
