"""Column expressions for text decoding, whitespace stripping and case conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
UTF8_BOM = b"\xef\xbb\xbf"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping a leading byte order mark and replacing invalid sequences with U+FFFD."""
    has_bom = F.substring(content, 1, len(UTF8_BOM)) == F.lit(UTF8_BOM)
    start = F.when(has_bom, len(UTF8_BOM) + 1).otherwise(1)
    return F.make_valid_utf8(F.substr(content, start).cast("string"))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def capitalize_words(text: Column, word_characters: str = r"\p{L}") -> Column:
    """Uppercase the first character and lowercase the rest of each word, defined as a run of `word_characters`.

    Spark's `initcap` only treats spaces as word boundaries, which would produce O'leary and Smith-jones.
    """

    def capitalize_if_word(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(rf"\A[{word_characters}]++\z"), capitalized)

    tokens = F.regexp_extract_all(
        text, F.lit(f"[{word_characters}]++|[^{word_characters}]++"), 0
    )
    capitalized_text = F.array_join(
        F.transform(tokens, lambda token: capitalize_if_word(token).otherwise(token)),
        "",
    )
    return capitalize_if_word(text).otherwise(capitalized_text)


def fold_case(text: Column) -> Column:
    """Lowercase `text` per character, so the length is preserved and no mapping depends on adjacent letters."""
    return F.replace(
        F.lower(F.replace(text, F.lit("İ"), F.lit("i"))), F.lit("ς"), F.lit("σ")
    )
