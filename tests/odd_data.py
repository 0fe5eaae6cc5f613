"""A small edge-case dataset for the tests. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricecast.schemas import CANDLE_FIELDS
from pricecast.sources.datasets import SCHEMAS, table_path

# Half an hour before the test session's time zone changes to daylight saving time.
START_EPOCH_SECONDS = 1_741_496_400
SYMBOL_ROW_COUNTS = {
    "HOT": 420,
    "hot": 130,
    "Ø币/a b%+": 40,
    "": 12,
    "FLAT": 35,
    "BLANK": 8,
    "ONE": 1,
    "OLD": 9,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

VALID_LINE = "2025-03-09 02:30:00,1,4,2,3,5,2025-03-09 02:30:59.999,6,7,8,9,10,11,12,13"


def _replace_field(field_no: int, text: str) -> str:
    fields = VALID_LINE.split(",")
    fields[field_no - 1] = text
    return ",".join(fields)


LINES_BY_KIND = {
    "blank": [None, "", " \r "],
    "header": [",".join(CANDLE_FIELDS), "open_time,x"],
    "field_count": ["\t", VALID_LINE + ",", VALID_LINE.replace(",", ";"), "x" * 30_000],
    "bad_time": [
        " " + ",".join(CANDLE_FIELDS),
        _replace_field(1, ""),
        _replace_field(1, "2025-02-30 00:00:00"),
        _replace_field(1, "2025-03-09 24:00:00"),
        _replace_field(1, "2025-03-09 23:59:60"),
        _replace_field(1, "2025-03-09T02:30:00"),
        _replace_field(1, "2025-03-09 02:30:00.5"),
        _replace_field(1, "2025-03-09 02:30:00\n"),
        _replace_field(7, "soon"),
        _replace_field(7, "2025-03-09").replace(",4,", ",NaN,"),
    ],
    "bad_number": [
        _replace_field(2, text)
        for text in (
            "NaN",
            "n/a",
            "Infinity",
            "1e999",
            "-1e999",
            "1d",
            "0x10",
            "７",
            ".",
            "1 2",
            "\t1",
        )
    ]
    + [
        _replace_field(15, "1\n"),
        _replace_field(9, "9" * 20_000 + "x"),
        _replace_field(4, "9" * 400),
    ],
    "good": [
        VALID_LINE,
        VALID_LINE + "\r",
        _replace_field(1, " 2024-02-29 23:59:59.999 "),
        _replace_field(1, "1969-12-31 23:59:30.500"),
        _replace_field(3, " \r"),
        _replace_field(7, ""),
        *(
            _replace_field(6, text)
            for text in ("+.5", "-5.", " 1E-3 ", "007", "1e-999")
        ),
    ],
}

PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"17",
    b'"ready"',
    b"{}",
    b'[{"symbol":"HOT","time":60}]',
    b"{'symbol': 'HOT', 'time': 60}",
    b'{"symbol":"HOT","time":60',
    b'{"symbol":"HOT","time":60,}',
    b'{"symbol":"HOT","time":060}',
    b'{"symbol":"HOT","price":NaN}',
    b'{"symbol":"HOT"} trailing',
    b'{"symbol":"HOT"}{"symbol":"hot"}',
    b'{"symbol":"HOT"},{"seal":1}] x',
    b'{"symbol":"HOT"}]',
    b'{"symbol":"tab\there"}',
    b'\xff{"symbol":"HOT","time":60}',
    b'{"symbol":"H\xe2\x82T","time":60}',
    b'\xef\xbb\xbf{"symbol":"HOT"}',
    b'{"note":"' + b'\\"' * 20_000,
    b' \r\n{ "symbol" : "HOT" , "time" : 60 , "prediction" : 1 }\t',
    b'{"symbol":"HOT","time":"0060","prediction":" 1e0 ","seal":5}',
    b'{"symbol":"HOT","time":60,"prediction":0.0}',
    b'{"symbol":"HOT","time":60,"prediction":-0.0}',
    b'{"symbol":"HOT","time":60,"prediction":2,"prediction":3,"time":120,"x":1,"x":"s"}',
    b'{"symbol":"HOT","time":60,"price":2,"price":null}',
    b'{"\\u0073ymbol":"\\u00d8\\"\\\\","time":253402300799,"PRICE":1,"":[]}',
    b'{"symbol":5,"time":253402300800,"price":1e999,"prediction":"1e999"}',
    b'{"symbol":"5","time":60.0,"price":true,"prediction":"NaN"}',
    b'{"symbol":["HOT"],"time":6e1,"price":{"a":1,"a":2},"prediction":[1.5]}',
    b'{"symbol":"","time":-60,"price":"","prediction":"\\t1"}',
    b'{"symbol":"~HOT","time":"~60","price":"~1","prediction":"1\\n"}',
    b'{"symbol":"HOT","time":" 60","price":"+.5","avg_of_last_1000_price":"5."}',
    b'{"symbol":"HOT","time":60,"price":1,"message":"{\\"time\\":120,\\"price\\":null}"}',
    b'{"symbol":"HOT","time":60,"price":1,"message":"{\\"symbol\\":7,\\"price\\":\\"n/a\\"}"}',
    b'{"symbol":"HOT","time":60,"message":{"price":1,"price":2}}',
    b'{"symbol":"HOT","time":60,"message":"{\\"price\\":1} x"}',
    b'{"symbol":"HOT","time":60,"message":"{\\"price\\":1}","message":"[1]"}',
    b'{"message":"{\\"message\\":\\"{\\\\\\"price\\\\\\":1}\\"}"}',
    b'{"symbol":"HOT","time":60,"prediction":4,"trace":"' + b"step=ok " * 9_000 + b'"}',
]


def from_epoch_seconds(seconds: float | None) -> datetime | None:
    """Convert epoch seconds to a UTC datetime, passing None through."""
    return (
        None
        if seconds is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)
    )


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema string of primitive types."""
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table to `output_dir` as Parquet, with rows in a seeded random order."""
    for name, rows in rows_by_table.items():
        shuffled = random.Random(name).sample(rows, len(rows))
        pq.write_table(
            make_arrow_table(SCHEMAS[name], shuffled), table_path(str(output_dir), name)
        )
    return str(output_dir)


def make_input_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every input table in arrival order."""
    candle_rows = candles()
    return {
        "candles": candle_rows,
        "candle_lines": candle_lines(candle_rows),
        "trades": trades(),
        "index_ticks": index_ticks(),
        "past_forecasts": past_forecasts(),
        "topic_records": topic_records(),
        "tree_nodes": tree_nodes(),
    }


def candles() -> list[tuple]:
    """Generate candles with duplicate, late, null and unaligned timestamps, and runs of null values.

    A third of the HOT rows fall in the same second.
    """
    rng = random.Random(1)
    rows = []
    for symbol, count in SYMBOL_ROW_COUNTS.items():
        time = -300 if symbol == "OLD" else START_EPOCH_SECONDS
        for index in range(count):
            is_hot_key = symbol == "HOT" and 150 <= index < 290
            time += (
                0
                if is_hot_key
                else rng.choice([60] * 12 + [0, 0, 180, -240, 3_600, 700_020])
            )
            price = (
                7.25
                if symbol == "FLAT"
                else 50 + 9 * math.sin(index / 23) + rng.random()
            )
            ohlc = [price, price + 1, price - 1, price]
            if symbol != "FLAT":
                ohlc = [
                    rng.choice([value] * 25 + [None, 0.0, value * 3]) for value in ohlc
                ]
            if symbol == "BLANK" or (symbol == "hot" and index >= 25):
                ohlc[1] = None
            open_time = (
                rng.choice([time] * 30 + [None, time + 17.25]) if count > 1 else time
            )
            close_time = rng.choice([time + 59.999] * 9 + [time + 60, None])
            volumes = [rng.choice([0.0, 2.0, 2.0, 9.0, -1.0, None]) for _ in range(5)]
            indicators = [rng.choice([7.25, price, None]) for _ in range(4)]
            rows.append(
                (
                    symbol,
                    from_epoch_seconds(open_time),
                    *ohlc,
                    volumes[0],
                    from_epoch_seconds(close_time),
                    *volumes[1:],
                    *indicators,
                )
            )
    return [(3 * index - 20, *row) for index, row in enumerate(rows)]


def candle_lines(candle_rows: list[tuple]) -> list[tuple]:
    """Generate CSV lines of every kind, plus lines that duplicate, correct, backfill and extend the archive."""
    rng = random.Random(2)
    lines = [
        ("mixed.csv", "NEW", text) for texts in LINES_BY_KIND.values() for text in texts
    ]
    lines += [
        ("headers.csv", "NEW", ",".join(CANDLE_FIELDS)),
        ("whole.csv", "ONE", VALID_LINE),
    ]
    for _, symbol, open_time, *values in candle_rows:
        if open_time and symbol != "FLAT" and open_time.timestamp() % 7 < 5:
            shift = (
                rng.choice([0, 0, 60, 120])
                if open_time.timestamp() > START_EPOCH_SECONDS + 3_000_000
                else 0
            )
            time = f"{open_time + timedelta(seconds=shift):%Y-%m-%d %H:%M:%S}"
            fields = [
                "" if v is None or isinstance(v, datetime) else repr(v) for v in values
            ]
            fields[3] = rng.choice([fields[3], fields[3], "61.5"])
            lines.append(
                (f"{symbol}/{rng.randrange(2)}.csv", symbol, ",".join([time, *fields]))
            )
    return [
        (2 * i, file_name, symbol, i + 1, text)
        for i, (file_name, symbol, text) in enumerate(lines)
    ]


def trades() -> list[tuple]:
    """Generate invalid, simultaneous, late and heavily duplicated trades, including a 70-day gap."""
    rng = random.Random(3)
    rows = []
    for symbol, count in SYMBOL_ROW_COUNTS.items():
        time = -200 if symbol == "OLD" else START_EPOCH_SECONDS
        for index in range(count):
            time += (
                70 * 86_400
                if (symbol, index) == ("", 6)
                else rng.choice([0, 0, 7.5, 50, 130, -20])
            )
            price = (
                None
                if symbol == "BLANK"
                else rng.choice([rng.uniform(45, 55)] * 9 + [None, 0.0])
            )
            quantity = rng.choice([rng.random()] * 12 + [None, 0.0, -1.0])
            side = rng.choice([True, False, None])
            rows.append(
                (
                    len(rows) * 7 % 1_009,
                    symbol,
                    from_epoch_seconds(time),
                    price,
                    quantity,
                    side,
                )
            )
    duplicates = [
        (2_000, "HOT", from_epoch_seconds(START_EPOCH_SECONDS), 50.0, 1.0, True)
    ] * 300
    return rows + duplicates + rng.sample(rows, 60)


def index_ticks() -> list[tuple]:
    """Generate ticks along a slow sine wave, with null timestamps and a run of null prices.

    A third of the ticks share one timestamp.
    """
    rng = random.Random(4)
    rows, time = [], START_EPOCH_SECONDS
    for index in range(900):
        time += 0 if 300 <= index < 600 else rng.choice([0, 0.125, 2, 5, -0.5])
        price = (
            None if 40 <= index < 160 else 50 + 9 * math.sin(index / 90) + rng.random()
        )
        rows.append(
            (2 * index, from_epoch_seconds(rng.choice([time] * 50 + [None])), price)
        )
    return rows


def past_forecasts() -> list[tuple]:
    """Generate forecast runs with missing, duplicate, null and unexpected steps.

    Some runs also have nonstandard step intervals or tied issue times.
    """
    rng = random.Random(5)
    rows = []
    for run_id in range(70):
        symbol = rng.choice(["HOT", "HOT", "GONE", *SYMBOL_ROW_COUNTS])
        model, steps = rng.choice(
            [("shallow", 20), ("deep", 4), ("deep", 6), ("other", 3)]
        )
        anchor = START_EPOCH_SECONDS + 60 * rng.randrange(-3, 25)
        stride = rng.choice([60, 60, 60, 120, 0])
        run = (
            run_id,
            symbol,
            model,
            from_epoch_seconds(START_EPOCH_SECONDS + rng.randrange(4)),
            anchor,
        )
        for step in range(1, steps + 1):
            prediction = rng.choice([rng.uniform(40, 60)] * 9 + [None])
            row = (*run, step, anchor + 60 + stride * (step - 1), prediction)
            rows += [row] * rng.choice([1] * 8 + [0, 3])
    return rows


def topic_records() -> list[tuple]:
    """Generate two copies of PAYLOADS plus duplicate and conflicting predictions on skewed partitions."""
    rng = random.Random(6)
    payloads = PAYLOADS * 2
    for _ in range(350):
        point = {
            "symbol": rng.choice(["HOT", *SYMBOL_ROW_COUNTS]),
            "time": START_EPOCH_SECONDS + 60 * rng.randrange(12),
        }
        text = json.dumps(
            {**point, rng.choice(["prediction"] * 3 + ["price"]): rng.randrange(48, 52)}
        )
        payloads.append(
            rng.choice([text, text, json.dumps({"message": text})]).encode()
        )
    rows = []
    for index, payload in enumerate(payloads):
        topic = (
            "prediction"
            if index < len(PAYLOADS) * 2
            else rng.choice(["prediction"] * 9 + ["Other"])
        )
        sent_at = from_epoch_seconds(
            START_EPOCH_SECONDS + 400 * (index // 2) - rng.choice([0, 0, 0, 9_000.125])
        )
        key = rng.choice([None, None, b"", b" k\xff"])
        rows.append(
            (
                topic,
                rng.choice([0, 0, 0, 1, 2]),
                2**33 + 3 * index,
                sent_at,
                0,
                key,
                payload,
            )
        )
    return rows


def make_stump(
    model: str, tree_no: int, weight: float, split: tuple, leaf_values: tuple
) -> list[tuple]:
    """Build the node rows of a decision stump, where `split` is (feature_no, threshold)."""
    root = (model, tree_no, 0, weight, *split, 1, 2, 0.0)
    return [root] + [
        (model, tree_no, node_id, weight, -1, 0.0, -1, -1, v)
        for node_id, v in enumerate(leaf_values, 1)
    ]


def tree_nodes() -> list[tuple]:
    """Return the node rows of two tree ensembles.

    One consists of stumps. The other has a single-leaf tree and an unbalanced tree with
    non-sequential node IDs.
    """
    return [
        *make_stump("shallow", 0, 1.0, (1, 50.0123), (72.0, 28.0)),
        *make_stump("shallow", 1, 0.5, (2, 50.0456), (4.0, -4.0)),
        *make_stump("shallow", 2, 0.25, (3, 50.0789), (2.0, -2.0)),
        *make_stump("shallow", 3, 0.25, (0, START_EPOCH_SECONDS + 600.0), (-1.0, 1.0)),
        ("deep", 0, 0, 1.0, -1, 0.0, -1, -1, 45.0),
        ("deep", 7, 0, 0.1, 1, 47.0123, 9, 4, 0.0),
        ("deep", 7, 9, 0.1, -1, 0.0, -1, -1, 130.0),
        ("deep", 7, 4, 0.1, 3, 51.0456, 2, 30, 0.0),
        ("deep", 7, 2, 0.1, -1, 0.0, -1, -1, 20.0),
        ("deep", 7, 30, 0.1, -1, 0.0, -1, -1, -60.0),
    ]
