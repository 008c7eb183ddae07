"""Small test tables in which nearly every row is an edge case. All values are synthetic, and the
malformed lines are intentional.
"""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedmill.schema import (
    CURATED_MAPPING,
    HEADER_NAMES,
    HOUR_PARTITION_COLUMNS,
    RAW_COLUMNS,
)

_ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
_TEXT = pa.string()
_LONG = pa.int64()
_MOMENT = pa.timestamp("us", "UTC")

SCHEMAS = {
    "curated_signals": [
        (m.target, _ARROW_TYPES[m.target_type]) for m in CURATED_MAPPING
    ],
    "crawled_rows": [(name, _TEXT) for name in RAW_COLUMNS + HOUR_PARTITION_COLUMNS],
    "export_lines": [
        ("file_name", _TEXT),
        ("line_no", _LONG),
        ("uploaded_at", _MOMENT),
        ("line", _TEXT),
    ],
    "put_rejections": [("file_name", _TEXT), ("line_no", _LONG), ("error_code", _TEXT)],
    "landed_lines": [
        ("file_path", _TEXT),
        ("line_no", _LONG),
        ("landed_at", _MOMENT),
        ("line", _TEXT),
    ],
    "stream_records": [
        ("record_id", _LONG),
        ("shard", _TEXT),
        ("arrived_at", _MOMENT),
        ("line", _TEXT),
    ],
    "side_files": [("file_path", _TEXT), ("content", _TEXT)],
    "published_counts": [("signal", _TEXT), ("orgs_count", _LONG)],
}

NEW_YEAR = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
HEADER_LINE = ";".join(HEADER_NAMES)

SIGNALS = [
    None,
    "",
    " ",
    "insolvency",
    "merger",
    "merger",
    "MERGER ",
    "d\u00e9p\u00f4t",
    "de\u0301po\u0302t",
]
SIGNALS += ["\u00c9X", "\U0001f600", "\uff5e"]
ORGS = [
    None,
    "",
    " ",
    "A1",
    "A1",
    "A1",
    "a1",
    " A1",
    "A1,B2",
    "B2, a1,",
    ",",
    "\U0001f600",
    "\uff5e",
]
WORDS = [
    None,
    "",
    " ",
    "x",
    "x ",
    "a;b",
    'say "hi"',
    '"',
    "c:\\",
    "\\N",
    "tab\t",
    "\u2028",
    "\U0001f600",
]
NUMBERS = [
    None,
    "",
    "0",
    "-0",
    "+5",
    "1",
    "1",
    "007",
    " 1",
    "1.",
    ".5",
    "1.0",
    "1e3",
    "1E+999",
    "1d",
    "NaN",
]
NUMBERS += [
    "0,5",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "1\u2028",
    "\u0661",
]
DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    1.0,
    -1.0,
    0.25,
    0.25,
    -99.0,
    1.0000001,
]
BAD_TIMES = [
    None,
    "",
    "2019-02-30 00:00:00",
    "2019-12-31 24:00:00",
    "2019-12-31 23:59:60",
    "2019-12-31",
]
BAD_TIMES += [
    "2019-12-31T10:00:00",
    " 2019-12-31 10:00:00",
    "2019-1-31 10:00:00",
    "2019-12-31 10:00:00\u2028",
]
BAD_PARTITION_VALUES = [
    None,
    "",
    "1",
    "13",
    "24",
    "31",
    "a=b",
    "x y",
    "%41",
    "\u0661\u0662",
]
EDGE_CASE_LINES = [
    "",
    "",
    " ",
    ";" * 12,
    ";" * 13,
    '"',
    '""',
    '"a"b' + ";" * 12,
    'a"b' + ";" * 12,
    '";' * 13,
]
EDGE_CASE_LINES += [
    HEADER_LINE,
    HEADER_LINE.upper(),
    ";".join(f'"{name}"' for name in HEADER_NAMES),
]
FOLDERS = [
    "",
    "2019/",
    "2019/12/31/",
    "2019/12/31/23/",
    "2019/12/31/23/",
    "2019/12/31/23/retry/",
]
FOLDERS += [
    "2020/01/01/00/",
    "2020/01/01/by hand/",
    "2020/01/01/a+b%20c/",
    "2020/it's/[01]/\u00e9=${x}/",
]


def join_fields(fields: list, quote_all: bool = False) -> str:
    """Format ``fields`` as a semicolon-delimited line, writing None as an unquoted empty field."""

    def format_field(field: str | None) -> str:
        if field is None:
            return ""
        needs_quotes = quote_all or field == "" or ";" in field or field.startswith('"')
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ";".join(map(format_field, fields))


def record_line(
    signal: str | None, org: str | None, happened: str = "2020-01-01 00:00:00"
) -> str:
    """Build a well-formed line with the given signal, org and event time. All other fields are fixed."""
    return join_fields(
        [
            "1",
            "0.5",
            org,
            "s",
            "src",
            "Name",
            "1",
            "title",
            "c",
            signal,
            "k",
            "0.9",
            happened,
        ]
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write every table to ``folder`` as Parquet. A table is empty unless its rows are passed as tuples."""
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


class EdgeCaseRowGenerator:
    """Generates rows from small pools of edge-case values, so that ties and duplicates are common."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def moment(self, lookback_days: int = 2) -> datetime.datetime:
        hours = 6 * self.random.randint(-4 * lookback_days, 4)
        offset_us = self.pick(
            [0, 0, 0, 1, -1, 1_000_000, 299_999_999, 300_000_000, 3_600_000_000]
        )
        return NEW_YEAR + datetime.timedelta(hours=hours, microseconds=offset_us)

    def time_text(self, lookback_days: int) -> str | None:
        if self.random.random() < 0.2:
            return self.pick(BAD_TIMES)
        return f"{self.moment(lookback_days):%Y-%m-%d %H:%M:%S}"

    def levels(self, lookback_days: int) -> list:
        partition_values = f"{self.moment(lookback_days):%Y %m %d %H}".split()
        if self.random.random() < 0.1:
            partition_values[self.random.randrange(4)] = self.pick(BAD_PARTITION_VALUES)
        return partition_values

    def fields(self, longs: list, doubles: list, lookback_days: int) -> list:
        pick = self.pick
        org_no = self.random.randrange(60)
        org = pick(ORGS) if self.random.random() < 0.6 else f"O{org_no}"
        names = (
            [None, "", f"N{org_no // 2}", f"N{(org_no + 1) // 2}"]
            if org == f"O{org_no}"
            else WORDS
        )
        return [
            *(pick(longs), pick(doubles), org, pick(WORDS[:4]), pick(WORDS[:5])),
            *(pick(names), pick(longs)),
            *(
                pick(WORDS),
                pick([None, "", f"c{org_no // 2}", f"c{(org_no + 1) // 2}"]),
            ),
            pick(SIGNALS[4:] if org == f"O{org_no}" else SIGNALS),
            *(
                pick([None, "", f"k{org_no}", f"k{org_no}"]),
                pick(doubles),
                self.time_text(lookback_days),
            ),
        ]

    def lines(self, count: int) -> list[str]:
        lines = []
        while len(lines) < count:
            line = join_fields(
                self.fields(NUMBERS, NUMBERS, 2), quote_all=self.random.random() < 0.5
            )
            split_index = self.random.randrange(len(line))
            random_value = self.random.random()
            if random_value < 0.15:
                lines.append(self.pick(EDGE_CASE_LINES))
            elif random_value < 0.35:
                lines += [line[:split_index], line[split_index:]]
            elif random_value < 0.45 and lines:
                lines.append(self.pick(lines))
            else:
                lines.append(line)
        return lines

    def curated_signals(self) -> list:
        longs = [None, 0, 1, 1, 2, 2**63 - 1]
        records = [self.fields(longs, DOUBLES, 20) for _ in range(500)]
        return [[*self.pick(records), *self.levels(20)] for _ in range(700)]

    def crawled_rows(self) -> list:
        rows = [
            [*self.fields(NUMBERS, NUMBERS, 1), *self.levels(1)] for _ in range(200)
        ]
        for row in rows:
            row[6] = self.pick([None, "", "n/a"])
            row[8] = None if row[15] == "31" else row[8]
        partial_header = [*HEADER_NAMES[:12], None]
        return (
            rows
            + rows[:9]
            + [
                [*names, *self.levels(1)]
                for names in [HEADER_NAMES, partial_header] * 3
            ]
        )

    def side_file(self, feed: str) -> str:
        header = {
            "watchlists": ["orgs_bvid"],
            "old_signals": ["ID", "sentiment", "orgs_bvid", "signal"],
        }.get(feed, ["name", "Name", "a.b c"])
        pools_by_feed = {
            "watchlists": [ORGS],
            "old_signals": [NUMBERS, NUMBERS, ORGS, SIGNALS],
        }
        column_pools = pools_by_feed.get(feed, [WORDS, NUMBERS, [None, ""]])
        lines = [
            join_fields([self.pick(pool) for pool in column_pools])
            for _ in range(self.random.randrange(6))
        ]
        for extra_line in (
            ";".join(header),
            ";".join(header).upper(),
            '"open;1',
            "",
            "a;b",
            "\u0131d",
        ):
            if self.random.random() < 0.3:
                lines.insert(self.pick([0, 0, len(lines)]), extra_line)
        line_ending = self.pick(["\n", "\r\n", "\r"])
        return line_ending.join(lines) + self.pick(
            ["", line_ending, line_ending * 2, "\n\r"]
        )

    def tables(self) -> dict[str, list]:
        exported = self.lines(1300)
        file_names = (
            ["a.csv"] * 1001
            + ["b/\U0001f600.csv"] * 200
            + ["b/\uff5e.csv"] * len(exported)
        )
        upload_times = [self.moment() for _ in range(3)]
        export_rows = [
            (file_names[i], 1000 * i - 9000, self.pick(upload_times), line)
            for i, line in enumerate(exported)
        ]
        export_rows += [
            ("blank.csv", 1, NEW_YEAR, ""),
            ("blank.csv", 2, NEW_YEAR, HEADER_LINE),
        ]
        export_rows += [("never.csv", 7, NEW_YEAR, record_line("only_here", None))]
        landed = (
            exported[:300] + exported[200:400] + exported[1001:1201] + self.lines(100)
        )
        streamed = self.lines(500) + ['"' + 'x""' * 150_000 + '"' + ";" * 12] * 4
        feeds = ["watchlists", "old_signals", "Odd feed", "old_signals_2"]
        return {
            "curated_signals": self.curated_signals(),
            "crawled_rows": self.crawled_rows(),
            "export_lines": export_rows,
            "put_rejections": [
                (*self.pick(export_rows)[:2], self.pick(["throttled", "Busy", ""]))
                for _ in range(300)
            ]
            + [("a.csv", 1, "unknown line"), ("gone.csv", 0, "unknown file")],
            "landed_lines": [
                (f"{self.pick(FOLDERS)}f{i % 3}.txt", i, self.moment(1), line)
                for i, line in enumerate(landed)
            ],
            "stream_records": [
                (9000 - 7 * i, self.pick(["s1", "s1", "s2", " "]), self.moment(), line)
                for i, line in enumerate(streamed)
            ]
            + [(-i, "s1", NEW_YEAR, streamed[-1]) for i in range(1, 6)],
            "side_files": [
                (
                    f"{feed}/{self.pick([*FOLDERS, 'y=1/=/a=b=c/z=/'])}{i}.csv",
                    self.side_file(feed),
                )
                for i in range(25)
                for feed in feeds
            ]
            + [
                ("loose.csv", "a;1"),
                ("watchlists", "A1"),
                ("empty/none.csv", ""),
                ("breaks/only.csv", "\r\n\n\r"),
            ],
            "published_counts": [
                ("", 3),
                (" ", 1),
                ("merger", 2),
                ("merger", 9),
                ("gone", 4),
                ("insolvency", 0),
            ],
        }
