"""Generate a small capture with ties, duplicates, nulls, boundary timestamps, extreme values and word skew.

All data, including the malformed text, is synthetic.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import timestamp_at

TIME = pa.timestamp("us", "UTC")
LONG = pa.int64()
TEXT = pa.string()
BYTES = pa.binary()
HEADERS = pa.list_(pa.struct([("header_key", TEXT), ("header_value", BYTES)]))
TABLE_SCHEMAS = {
    "topic_records": {
        "topic": TEXT,
        "partition_id": LONG,
        "record_offset": LONG,
        "record_key": BYTES,
        "payload": BYTES,
        "created_at": TIME,
        "timestamp_type": pa.int32(),
        "headers": HEADERS,
        "arrived_at": TIME,
    },
    "offset_commits": {
        "commit_id": LONG,
        "group_name": TEXT,
        "topic": TEXT,
        "partition_id": LONG,
        "next_offset": LONG,
        "committed_at": TIME,
    },
    "text_files": {
        "file_id": LONG,
        "folder": TEXT,
        "file_name": TEXT,
        "modified_at": TIME,
        "content": BYTES,
    },
    "input_paths": {"arg_no": LONG, "folder": TEXT},
    "socket_lines": {
        "line_id": LONG,
        "conn_id": LONG,
        "host_name": TEXT,
        "port_no": pa.int32(),
        "arrived_at": TIME,
        "line": TEXT,
    },
    "socket_chunks": {
        "conn_id": LONG,
        "chunk_no": LONG,
        "arrived_at": TIME,
        "payload": BYTES,
    },
    "feed_strings": {"seq_no": LONG, "emitted_at": TIME, "line": TEXT},
    "printed_lines": {"print_id": LONG, "run_id": LONG, "run_kind": TEXT, "line": TEXT},
    "documents": {"doc_id": LONG, "text": TEXT},
    "events": {
        "event_id": LONG,
        "ts": pa.timestamp("us"),
        "event_type": TEXT,
        "value": pa.float64(),
    },
}

WORDS = (
    "a b B Hello hello streams it's x_1-y Café İx \N{KELVIN SIGN}elvin \U0001f600\U0001f600\U0001f600 "
    "a\U0001f600bc 42 v7 @ @ann #\N{LINE SEPARATOR} (a,1) a: %s \\d long>5 a\N{NO-BREAK SPACE}b \x85 "
    "\N{BYTE ORDER MARK}a \N{REPLACEMENT CHARACTER} \x00"
).split(" ")
WORD_SEPARATORS = [" "] * 8 + ["  ", "\t", "\x0b", "\f", "\r", "\n", "\r\n", "\r\r\n"]
INVALID_UTF8_SEQUENCES = [
    b"\xff",
    b"\xe2\x82",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x98",
    b"\xc0\xaf",
]
TOPICS = [
    "source-topic",
    "source-topic",
    "line-topic",
    "alert-topic",
    "alert-mirror",
    "",
    "a/b=c %",
    "007",
]
FOLDERS = ["inbox", "notes", "notes/old", "chat export", "", "Inbox", "é*"]


def write_edge_case_capture(output_dir: Path, seed: int = 1, size: int = 400) -> str:
    """Write all tables, with about ``size`` rows in the larger ones, and return the output directory."""
    generator = _RowGenerator(seed, size)
    for table_name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in getattr(generator, table_name)()]
        generator.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


class _RowGenerator(random.Random):
    def __init__(self, seed: int, size: int):
        super().__init__(seed)
        self.size = size

    def topic_records(self):
        for offset in self._ids(self.size):
            arrived_at = self._time()
            delay = timedelta(
                seconds=self.choice([0, 1, 60, 65, 65.000001, 3600, -90_000])
            )
            outliers = [
                datetime(year, 1, 1, 0, 0, 0, 7, UTC) for year in (1600, 1969, 9000)
            ]
            created_at = self.choice(
                [arrived_at - delay] * 12
                + [None, datetime.fromtimestamp(0, UTC), *outliers]
            )
            key = self.choice(
                [None, b"", b"hot", b"hot", b"\xff\x00", str(offset % 9).encode()]
            )
            position = (self.choice(TOPICS), self.choice([0, 0, 1, -1]), offset)
            row = (
                *position,
                key,
                self._bytes(),
                created_at,
                0,
                self._headers(),
                arrived_at,
            )
            yield from [row] * self.choices([1, 2, 40], [100, 8, 1])[0]

    def offset_commits(self):
        for commit_id in self._ids(self.size // 3):
            consumer_group = self.choice(["count-group", "relay-group"])
            offset = self.choice([None, 0, 2**62, *self._ids(4)])
            committed_at = timestamp_at(self.randrange(3))
            yield commit_id, consumer_group, self.choice(TOPICS), self.choice(
                [0, 1, 5]
            ), offset, committed_at

    def text_files(self):
        shared_words = [f"w{n}" for n in self.sample(range(100), 24)]
        for index, file_id in enumerate(self._ids(self.size // 10)):
            text = b"\n".join(self._bytes() or b"" for _ in range(self.randrange(6)))
            content = (
                " ".join(shared_words).encode()
                if index < 3
                else self.choice([text] * 8 + [None])
            )
            yield file_id, self.choice(FOLDERS), "a file", timestamp_at(
                -86_400 * self.randrange(5)
            ), content

    def input_paths(self):
        return list(enumerate(["notes", "inbox", "notes", "spool", "", "é*"]))[
            : self.size
        ]

    def socket_lines(self):
        for line_id in self._ids(self.size):
            conn_id = self.choice([1, self.randrange(-5, 20)])
            yield line_id, conn_id, "host", 9000, self._time(), self._line()

    def socket_chunks(self):
        for conn_id in self._ids(self.size // 50):
            data = b"\r\n".join(self._bytes() or b"" for _ in range(self.randrange(20)))
            chunk_no = self.randrange(3)
            while data:
                chunk_size = self.choice([0, 1, 1, 2, 3, 30])
                yield from [
                    (conn_id, chunk_no, self._time(), data[:chunk_size])
                ] * self.choice([1, 1, 2])
                data = data[chunk_size:]
                chunk_no = chunk_no + self.choice([1, 1, 4])

    def feed_strings(self):
        return [
            (seq_no, self._time(), self._line() or "")
            for seq_no in self._ids(self.size // 2)
        ]

    def printed_lines(self):
        templates = [
            "{} : {}",
            "{}: {}",
            "({},{})",
            "({},{})",
            "{} : {} ",
            "({},{})\n",
            "INFO {} : {}",
        ]
        for print_id in self._ids(self.size):
            word = self.choice(["", "the", "the", self.choice(WORDS)])
            count = self.choice(
                [1, 2, 3, 4, 5] * 4 + [0, -1, "01", "٣", 10**17, 10**18]
            )
            line = self.choice(
                [self.choice(templates).format(word, count)] * 20 + [None, ""]
            )
            yield print_id, self.randrange(3), self.choice(
                ["running", "running", "window", "x"]
            ), line

    def documents(self):
        return [(doc_id, self._line()) for doc_id in self._ids(self.size // 2)]

    def events(self):
        base_times = [
            datetime(2024, 3, 10),
            datetime(2024, 11, 3),
            datetime(1969, 12, 31, 22),
        ]
        for _ in range(self.size):
            ts = self.choice(base_times) + timedelta(
                hours=self.randrange(4), microseconds=self.randint(-1, 1)
            )
            value = self.choice(
                [
                    None,
                    float("nan"),
                    float("inf"),
                    float("-inf"),
                    self.randint(-8, 80) / 4,
                ]
            )
            yield 1, self.choice([ts] * 9 + [None]), self.choice(
                ["a", "A", "", None]
            ), value

    def _ids(self, count: int) -> list[int]:
        return [
            -(2**40),
            2**60,
            *self.sample(range(-50, 2 * self.size + 2), count),
        ][:count]

    def _time(self) -> datetime:
        seconds = self.choice([0, 30 * self.randint(-6, 6), 5 * self.randint(-40, 40)])
        return timestamp_at(seconds) + timedelta(
            microseconds=self.choice([0, 0, 0, 1, -1, 999])
        )

    def _line(self) -> str | None:
        if self.random() < 0.3:
            return self.choice([None, "", " ", "\t \r", "the", "the", " the the "])
        words = [
            self.choice(["the", self.choice(WORDS)]) for _ in range(self.randint(1, 8))
        ]
        return "".join(
            word + self.choice(WORD_SEPARATORS) for word in words
        ) + self.choice(["", *WORDS])

    def _bytes(self) -> bytes | None:
        line = self._line()
        if line is None:
            return None
        data = line.encode()
        pos = self.randint(0, len(data))
        return (
            data[:pos] + self.choice(INVALID_UTF8_SEQUENCES) + data[pos:]
            if self.random() < 0.15
            else data
        )

    def _headers(self) -> list[tuple] | None:
        keys = self.choices(
            ["record-id", "record-id", "Record-Id", None], k=self.randrange(3)
        )
        values = [
            None,
            b"",
            b"\xff",
            b"\xfe",
            *(str(self.randrange(40)).encode() for _ in range(8)),
        ]
        return (
            None
            if self.random() < 0.1
            else [(key, self.choice(values)) for key in keys]
        )
