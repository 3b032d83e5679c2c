"""A small export of edge cases: ties, constant series, extreme values, unusual names and malformed JSON.

All symbols, payloads, files and log lines are synthetic.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from quotelake.schemas import QUOTE_JSON_KEYS, RECORD_JSON_KEYS, SERIES_JSON_KEY
from quotelake.sources.export import TABLE_SCHEMAS
from tests.samples import RUN_TIMESTAMP, make_arrow_table

# The last two symbols sort in opposite order by UTF-16 code unit and by code point.
SYMBOLS = ["", " A", "A", "a", "A.B", "Ａ", "𝐀"]
FILES = [
    f"01-bronze/{name}"
    for name in ("a.json", "b.json", "B.json", "c d%41+.txt", "_e", "Ａ", "𝐀")
] + ["b.json"]
DATES = [
    "2024-11-29",
    "2024-11-30",
    "2024-12-01",
    "2024-12-02",
    "2025-01-01",
    "1969-12-31",
]
BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "0000-01-01",
    "2024-12-1",
    "2024-12-01 ",
    "2024-12-01\n",
]
PRICES = ["10", "10.00", " 1e1 ", "+12.5", ".5", "7."]
BAD_PRICES = [None, "", "0", "-0.0", "-1", "NaN", "inf", "1d", "1e999", "10\n", "1,5"]
VOLUMES = ["0", "-0", "1000", "1e3", "1000.0", " 7", "9007199254740993"]
BAD_VOLUMES = [None, "", "-1", "12.5", "9223372036854775808", "3f"]
SUNDAY_END_OF_DAY = datetime(2024, 12, 1, 23, 59, 59, tzinfo=UTC)


def write_export(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per export table. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every export table, keyed by table name."""
    rng = random.Random(seed)
    landing_times = [
        SUNDAY_END_OF_DAY + timedelta(seconds=seconds)
        for seconds in (-9, 0, 0, 1, 86_400 * 30)
    ]
    return {
        "api_responses": _generate_responses(rng),
        "bronze_uploads": _generate_uploads(rng),
        "bronze_files": [
            (name, rng.choice(landing_times))
            for name in [*FILES[1:], "01-bronze/no records"]
        ],
        "bronze_quotes": [
            (rng.choice(FILES), *_generate_record(rng)) for _ in range(900)
        ]
        * 2,
        "processed_files": [
            (name,)
            for name in (FILES[0], FILES[1], FILES[1], FILES[5], f"{FILES[2]} ", "gone")
        ],
        "silver_quotes": _generate_silver_rows(rng),
        "gold_quotes": _generate_gold_rows(rng),
        "symbol_universe": [
            (symbol,) for symbol in (*SYMBOLS[:-1], "A", "NEVER", "ONLY_FAILS", "FLAT")
        ],
        "run_logs": _generate_log_lines(rng),
    }


def _generate_record(rng: random.Random) -> tuple:
    def sample_value(valid_values: list, invalid_values: list):
        return rng.choice(valid_values if rng.random() < 0.85 else invalid_values)

    prices = [sample_value(PRICES, BAD_PRICES) for _ in range(4)]
    return (
        sample_value(SYMBOLS, [None]),
        sample_value(DATES, BAD_DATES),
        *prices,
        sample_value(VOLUMES, BAD_VOLUMES),
    )


def _generate_responses(rng: random.Random) -> list[tuple]:
    def make_payload() -> str:
        records = [_generate_record(rng) for _ in range(rng.randrange(6))]
        series = {
            record[1]
            or "": dict(zip(QUOTE_JSON_KEYS.values(), record[2:], strict=True))
            for record in records
        }
        return json.dumps(
            {SERIES_JSON_KEY: series | {"bare": {"symbol": "INSIDE"}}, "after": [1]},
            indent=1,
        )

    edge_cases = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '"text"',
        "<html>",
        make_payload()[:-1],
        make_payload() + "}",
        f"[{make_payload()}]",
    ]
    edge_cases += [
        json.dumps({SERIES_JSON_KEY: value})
        for value in (None, "text", "", [], [{}], 5, {})
    ]
    edge_cases += [
        json.dumps({"inner": {SERIES_JSON_KEY: {}}}),
        json.dumps({SERIES_JSON_KEY.lower(): {}}),
        "{} {}",
    ]
    payloads = [
        (rng.choice(SYMBOLS), body)
        for body in edge_cases + [make_payload() for _ in range(25)]
    ]
    payloads += [("ONLY_FAILS", None)] * 2
    rng.shuffle(payloads)
    fetch_times = [
        SUNDAY_END_OF_DAY + timedelta(seconds=seconds) for seconds in (-7200, 0, 1)
    ]
    return [
        (response_id, symbol, rng.choice(fetch_times), body)
        for response_id, (symbol, body) in enumerate(payloads, -5)
    ]


def _generate_uploads(rng: random.Random) -> list[tuple]:
    def make_records(count: int) -> list[dict]:
        return [
            dict(zip(RECORD_JSON_KEYS.values(), _generate_record(rng), strict=True))
            for _ in range(count)
        ]

    valid_record = {
        "symbol": 'q"\\\n',
        "date": DATES[0],
        "4. close": "1",
        "5. volume": "1",
        "Symbol": "other",
    }
    json_array = json.dumps([valid_record])
    bodies = [
        "",
        " ",
        "[ ]",
        "null",
        "text",
        json.dumps(valid_record),
        json_array * 2,
        json_array[:-1],
        "[{}]",
    ]
    bodies += [
        json.dumps([valid_record, valid_record | {"date": ""}]),
        json.dumps([valid_record | {"5. volume": None, "date": "x"}]),
    ]
    files = [
        (name, json.dumps(make_records(30), ensure_ascii=rng.random() < 0.5))
        for name in FILES
    ]
    return files + [(f"01-bronze/odd{i}.gz", body) for i, body in enumerate(bodies)]


def _generate_silver_rows(rng: random.Random) -> list[tuple]:
    days = [
        date(2024, 10, 20) + timedelta(days=offset)
        for offset in range(110)
        if offset % 7
    ]
    histories = {
        symbol: [
            (
                day,
                rng.choice([10, 10, 10, 12.5, 15, 7]),
                rng.choice([0, 7, 1000, 1000, 5000]),
            )
            for day in days
        ]
        for symbol in SYMBOLS
    }
    histories = {
        symbol: rng.sample(quotes, rng.randrange(15, len(days)))
        for symbol, quotes in histories.items()
    }
    histories |= {
        "FLAT": [(day, 0.1, 0) for day in days],
        "DOUBLES": [(day, 2.0**i, 2**53 + 1) for i, day in enumerate(days[:30])],
        "ONE_DAY": [(date(2020, 2, 29), 5, 0)],
        "TWO_DAYS": [(days[0], 5, 1), (days[-1], 50, 1)],
        "OUTLIERS": [
            (day, 100 + (4.0 ** (i // 12) / 500 if i % 12 == 1 else 0), 3)
            for i, day in enumerate(days)
        ],
    }
    return [
        (symbol, day, float(price), volume, RUN_TIMESTAMP)
        for symbol, quotes in histories.items()
        for day, price, volume in quotes
    ]


def _generate_gold_rows(rng: random.Random) -> list[tuple]:
    days = [
        date(2023, 7, 3),
        date(2024, 6, 30),
        date(2024, 7, 1),
        date(2024, 7, 31),
        date(2024, 11, 29),
    ]
    prices = {
        symbol: [rng.choice([None, 10.0, 10.0, 12.5]) for _ in days]
        for symbol in SYMBOLS
    }
    prices |= {
        "NO_PRICE": [None] * 5,
        "FROM_ZERO": [0.0, 1.0, 1.0, 1.0, 1.0],
        "NEAR": [10.00000001] * 5,
    }
    return [
        (
            symbol,
            day,
            price,
            price,
            price,
            rng.choice([None, 0.5, 1000.0]),
            RUN_TIMESTAMP,
            day.year,
            day.month,
            day.day,
        )
        for symbol, history in prices.items()
        for day, price in zip(days, history, strict=True)
    ]


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    messages = [
        "run started",
        "run ended",
        "records read: 007",
        "records kept: 5",
        "records dropped: 2",
    ] * 3
    messages += [
        "run started ",
        "run ended\n",
        "records read: -1",
        "records read: 5 - more",
        "a - run started",
        "",
    ]
    timestamps = [
        "2024-03-31 02:30:00,000",
        "2024-03-31 02:30:01,500",
        "2024-09-29 02:15:00,001",
    ] * 4
    timestamps += ["2024-02-30 00:00:00,000", "2024-03-31 25:00:00,000"]
    timestamps += ["2024-03-31 02:30:00.000", " 2024-03-31 02:30:00,000"]
    levels = ["INFO"] * 12 + ["WARNING", "ERROR", "DEBUG", "info"]
    return [
        (log_file, line_no, " - ".join(map(rng.choice, (timestamps, levels, messages))))
        for log_file, end_line_no in {"long": 400, "short": 12, "": 30}.items()
        for line_no in range(1, end_line_no)
    ]
