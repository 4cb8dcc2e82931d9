"""Formatting and parsing for the three word count line formats."""

import re
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    struct,
    substring,
    substring_index,
    when,
)

# A positive integer of up to 18 digits, which always fits in 64 bits.
COUNT_PATTERN = "[1-9][0-9]{0,17}"


class CountStyle(Enum):
    """A word count line format, defined by its prefix, separator and suffix."""

    SPACED = ("", " : ", "")
    COMPACT = ("", ": ", "")
    TUPLE = ("(", ",", ")")

    def format(self, word_col: str = "word", count_col: str = "count") -> Column:
        """Format the word and count columns as a line. The word is never quoted or escaped."""
        prefix, separator, suffix = (lit(text) for text in self.value)
        return concat(
            prefix, word_col, separator, col(count_col).cast("string"), suffix
        )

    def parse(self, line: Column) -> Column:
        """Parse a line into a ``(style, word, count)`` struct, or null unless the whole line matches."""
        prefix, separator, suffix = self.value
        pattern = rf"\A{re.escape(prefix)}\S*{re.escape(separator)}{COUNT_PATTERN}{re.escape(suffix)}\z"
        tail = substring_index(line, separator, -1)
        digits = left(tail, length(tail) - len(suffix))
        word_length = length(line) - length(tail) - len(prefix + separator)
        return when(
            line.rlike(pattern),
            struct(
                lit(self.name.lower()).alias("style"),
                substring(line, len(prefix) + 1, word_length).alias("word"),
                digits.try_cast("long").alias("count"),
            ),
        )


def parse_any_style(line: Column) -> Column:
    """Parse a line into a ``(style, word, count)`` struct, or null if no style matches."""
    return coalesce(*(style.parse(line) for style in CountStyle))
