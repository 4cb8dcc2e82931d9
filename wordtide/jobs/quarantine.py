"""Jobs that decode or parse input and quarantine malformed records for inspection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordtide.operators.printed import INVALID_STYLE, parse_lines
from wordtide.operators.records import (
    with_payload_status,
    deduplicate_records,
    decode_payloads,
)
from wordtide.sinks.base import Sink


def decode_with_quarantine(records: DataFrame, quarantine: Sink) -> DataFrame:
    """Return each distinct record's position, ``status`` and ``line``. Quarantine malformed ones as bytes."""
    malformed = with_payload_status(records).filter(col("status") == "malformed")
    quarantine.write(deduplicate_records(malformed, "payload"))
    return decode_payloads(
        with_payload_status(deduplicate_records(records, "payload"))
    ).drop("payload")


def parse_with_quarantine(lines: DataFrame, quarantine: Sink) -> DataFrame:
    """Add each line's ``style``, ``word`` and ``count``, and copy invalid lines to ``quarantine`` unchanged."""
    parsed = parse_lines(lines)
    quarantine.write(
        parsed.filter(col("style") == INVALID_STYLE).select(*lines.columns)
    )
    return parsed
