"""Column functions for decoding bytes and splitting text into lines and words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    concat,
    element_at,
    encode,
    greatest,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    shiftright,
    size,
    split,
    when,
)

from wordtide.functions.arrays import bind_once

# The characters that separate raw words: space, tab, LF, VT, FF and CR.
SEPARATORS = " \t\n\x0b\f\r"

# The two non-ASCII letters that lowercase to ASCII. The combining dot left after the i ends the word.
ASCII_LOWERCASE_MAP = {
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "i ",
    "\N{KELVIN SIGN}": "k",
}


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal malformed subsequence with one U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def raw_words(line: Column) -> Column:
    """Split a line on each separator character, preserving case and punctuation.

    Leading and interior empty tokens are kept; trailing ones are dropped. An empty line yields one
    empty token, while a whitespace-only or null line yields none.
    """
    return (
        when(line.rlike(r"\S"), split(rtrim(line, lit(SEPARATORS)), r"\s"))
        .when(line == "", array(lit("")))
        .otherwise(array())
    )


def normalized_words(text: Column) -> Column:
    """Lowercase the text and extract runs of ``a-z``, ``0-9`` and ``_``. Null input returns null."""
    # Spark lowercases non-ASCII text using the JVM locale, so convert to ASCII first.
    mapped = text
    for letter, replacement in ASCII_LOWERCASE_MAP.items():
        mapped = replace(mapped, lit(letter), lit(replacement))
    ascii_text = when(_is_ascii(text), text).otherwise(
        regexp_replace(mapped, r"\P{ASCII}+", " ")
    )
    return regexp_extract_all(lower(ascii_text), lit(r"\w+"), 0)


def spellings(text: Column) -> Column:
    """Extract non-empty, whitespace-delimited tokens without normalizing them."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def text_lines(text: Column) -> Column:
    """Split text on LF or CRLF. A lone CR is preserved, and the final line ending is optional."""

    def drop_trailing_empty_line(lines: Column) -> Column:
        return F.slice(
            lines, 1, size(lines) - (element_at(lines, -1) == "").cast("int")
        )

    split_lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    return bind_once(split_lines, drop_trailing_empty_line)


def strip_trailing_cr(line: Column) -> Column:
    """Remove the single trailing CR left by splitting CRLF text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def utf16_length(word: Column) -> Column:
    """Return the length in UTF-16 code units. A surrogate pair, such as an emoji, counts as two."""
    code_units = shiftright(octet_length(encode(word, "UTF-16BE")), 1)
    return when(_is_ascii(word), octet_length(word)).otherwise(code_units).cast("long")


def cooccurrence_pairs(words: Column, reach: int = 1) -> Column:
    """Return the ``(first_word, second_word)`` pairs that are 1 to ``reach`` positions apart."""

    def pairs_at_distance(tokens: Column, distance: int) -> Column:
        pair_count = greatest(size(tokens) - distance, lit(0))
        return arrays_zip(
            F.slice(tokens, 1, pair_count).alias("first_word"),
            F.slice(tokens, 1 + distance, pair_count).alias("second_word"),
        )

    distances = range(1, reach + 1)
    return bind_once(
        words, lambda tokens: concat(*(pairs_at_distance(tokens, d) for d in distances))
    )


def _is_ascii(text: Column) -> Column:
    return octet_length(text) == length(text)
