"""Reusable SQL fragments for the plans' DuckDB reference queries."""

SEPARATOR_PATTERN = r"[ \t\n\x0B\f\r]"
NON_SEPARATOR_PATTERN = r"[^ \t\n\x0B\f\r]"

# Matches hex-encoded bytes: the longest prefix of a valid UTF-8 sequence, or else any single byte.
UTF8_SEQUENCE_PATTERN = (
    "(?:C[2-9A-F]|D.)[89AB]."
    "|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?"
    "|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}"
    "|.."
)


def decode_utf8(blob: str) -> str:
    """Return SQL that decodes a UTF-8 blob, replacing each maximal malformed subsequence with U+FFFD."""
    sequences = f"regexp_extract_all(hex({blob}), '{UTF8_SEQUENCE_PATTERN}')"
    decoded_chars = f"list_transform({sequences}, lambda u: coalesce(try(decode(unhex(u))), chr(65533)))"
    return f"coalesce(try(decode({blob})), array_to_string({decoded_chars}, ''))"


def raw_word_list(line_col: str = "line") -> str:
    """Return SQL that splits a line into a list of raw words."""
    return f"""CASE WHEN {line_col} = '' THEN ['']
        WHEN regexp_matches({line_col}, '{NON_SEPARATOR_PATTERN}')
        THEN string_split_regex(regexp_replace({line_col}, '{SEPARATOR_PATTERN}+$', ''), '{SEPARATOR_PATTERN}')
        ELSE [] END"""


def normalized_word_list(line_col: str = "line") -> str:
    """The list of a line's normalized words. DuckDB's ``lower`` drops the dot of U+0130."""
    return f"regexp_extract_all(lower(replace({line_col}, chr(304), 'i' || chr(775))), '[a-z0-9_]+')"


def unnest_raw_words(relation: str) -> str:
    """Return a subquery that unnests ``line`` into one row per raw ``word``, with its ``pos``."""
    return _unnest_words(relation, raw_word_list())


def unnest_normalized_words(relation: str) -> str:
    """Return a subquery that unnests ``line`` into one row per normalized ``word``, with its ``pos``."""
    return _unnest_words(relation, normalized_word_list())


def window(seconds: int, time_col: str = "arrived_at") -> str:
    """Return SQL for the start of the tumbling window that contains ``time_col``."""
    return f"time_bucket(to_seconds({seconds}), {time_col})"


def cooccurrence_counts(relation: str, id_col: str, reach: int) -> str:
    """Return a subquery counting pairs ``word_a`` < ``word_b`` at most ``reach`` positions apart in a text."""
    words = f"(SELECT {id_col}, pos, word FROM {unnest_normalized_words(relation)})"
    return f"""(
        SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b,
               count(*) AS meetings
        FROM (SELECT *, pos + unnest(generate_series(1, {reach})) AS near FROM {words}) a
        JOIN {words} b ON b.{id_col} = a.{id_col} AND b.pos = a.near AND b.word <> a.word
        GROUP BY ALL)"""


def _unnest_words(relation: str, words_expr: str) -> str:
    return f"""(
        SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) - 1 AS pos
        FROM (SELECT *, {words_expr} AS words FROM {relation}))"""


FILES = f"(SELECT *, {decode_utf8('content')} AS line FROM text_files)"
DELIVERIES = f"(SELECT *, {decode_utf8('payload')} AS line FROM topic_records)"
RECORDS = f"(SELECT DISTINCT * FROM {DELIVERIES})"

_COUNT_PATTERN = "([1-9][0-9]{0,17})"
PRINTED_RESULTS = rf"""(
    SELECT printed_lines.*, style, regexp_extract(line, pattern, 1) AS word,
           TRY_CAST(regexp_extract(line, pattern, 2) AS BIGINT) AS count
    FROM printed_lines JOIN (VALUES
        ('spaced', '^({NON_SEPARATOR_PATTERN}*) : {_COUNT_PATTERN}$'),
        ('compact', '^({NON_SEPARATOR_PATTERN}*): {_COUNT_PATTERN}$'),
        ('tuple', '^\(({NON_SEPARATOR_PATTERN}*),{_COUNT_PATTERN}\)$')
    ) styles(style, pattern) ON regexp_matches(line, pattern))"""

WORD_LENGTH = r"length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', '..', 'g'))"
