"""Name normalization and initial-letter extraction."""

from __future__ import annotations

import unicodedata
from functools import cache
from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from onomast.functions.text import capitalize_words

# Surname stems that are capitalized after their prefix. Replacements are applied in this order.
CAPITALIZED_STEMS = {
    "Mc": (
        "donald gregor kenzie kenna carthy mahon namara neil lean laughlin intyre millan bride cann"
        " cormack dermott donagh donnell fadden gee gill govern grath guire intosh kay kinley loughlin"
        " nally nulty sweeney"
    ).split(),
    "Mac": "gregor donald kenzie kay leod lean".split(),
}

# ASCII base letters for characters that have no canonical Unicode decomposition.
BASE_LETTER_OVERRIDES = {
    "Æ": "A",
    "Ð": "D",
    "Đ": "D",
    "Ł": "L",
    "Ø": "O",
    "Œ": "O",
    "Þ": "T",
}
# The Angstrom sign is the highest code point that decomposes to a Latin letter.
MAX_LATIN_VARIANT_CODE_POINT = 0x212B


def is_plain_name(name: Column) -> Column:
    """Return whether `name` is just capitalized alphabetic words: the common case, already valid and normalized."""
    return name.rlike(r"\A\p{Lu}\p{Ll}*+(?:[' -]\p{Lu}\p{Ll}++)*+\z")


def normalize_name(name: Column) -> Column:
    """Trim spaces, add periods to spaced initials and capitalize each word: `a j` -> `A.J.`, `O'LEARY` -> `O'Leary`."""
    trimmed = F.trim(name)
    dotted_initials = F.concat(F.translate(trimmed, " ", "."), F.lit("."))
    formatted = F.when(
        trimmed.rlike(r"\A[A-Za-z](?: [A-Za-z])++\z"), dotted_initials
    ).otherwise(trimmed)
    return capitalize_words(formatted, r"\p{L}\p{Nd}")


def restore_inner_capital(name: Column) -> Column:
    """Capitalize known Mc/Mac stems (`Mcdonald` -> `McDonald`). Not used in staging, as it also matches substrings."""
    for prefix, stems in CAPITALIZED_STEMS.items():
        for stem in stems:
            name = F.replace(
                name, F.lit(prefix + stem), F.lit(prefix + stem.capitalize())
            )
    return name


def initial(name: Column) -> Column:
    """Return the first character of `name` mapped to its base letter A-Z, or unchanged if it has none."""
    base_letters = _build_base_letter_map()
    return F.translate(
        F.substring(name, 1, 1), "".join(base_letters), "".join(base_letters.values())
    )


@cache
def _build_base_letter_map() -> dict[str, str]:
    base_letters = {}
    for character in map(chr, range(ord("a"), MAX_LATIN_VARIANT_CODE_POINT + 1)):
        base = unicodedata.normalize("NFD", character)[0].upper()
        base = BASE_LETTER_OVERRIDES.get(base, base)
        if len(base) == 1 and base in ascii_uppercase:
            base_letters[character] = base
    return base_letters
