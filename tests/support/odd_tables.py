"""Small versions of every input table, covering edge cases. All data is synthetic, including the malformed text."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from comove.sources.tables import SCHEMAS

DAYS = [dt.date(2017, 10, 1) + dt.timedelta(offset) for offset in range(455)]
BUSINESS_DAYS = [day for day in DAYS if day.weekday() < 5]

FUTURES = ["OIL", 'gas.`2`, "wet" ', "oil"]
# The last two symbols are in code-point order; UTF-16 ordering would swap them.
EDGE_CASE_SYMBOLS = ['a, "b" ', "two\nlines", "\N{FULLWIDTH DIGIT ONE}", "\U0001f9ea"]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def write_table(directory: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, directory / f"{name}.parquet")


def write_edge_case_tables(directory: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    headers, lines = _generate_invoices(rng)
    products, futures = _generate_feeds(rng)
    tables = {
        "invoice_headers": headers,
        "invoice_lines": lines,
        "price_history": _generate_history(rng),
        "unit_rules": _UNIT_RULES,
        "product_prices": products,
        "futures_prices": futures,
        "intraday_quotes": _generate_quotes(rng),
        "feed_files": [
            (3 * i, ("chem", "fut")[i % 2], "p q+%.csv", DAYS[i], text)
            for i, text in enumerate(_CSV_TEXTS)
        ],
        "train_requests": [(i, *request) for i, request in enumerate(_REQUESTS)],
        "saved_models": _generate_models(rng),
    }
    for name, rows in tables.items():
        write_table(directory, name, rng.sample(rows, len(rows)))
    return str(directory)


def _generate_invoices(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    items = ["HOT", "HOT", "HOT", "B-02", "B-02 ", "b-250", "", *EDGE_CASE_SYMBOLS[:2]]
    units = [
        "TOTE250",
        "DRUM180",
        "55 GAL",
        "JUG2.5",
        "TANK1800",
        "DRUM_5",
        "DRUMX5",
        "EACH",
        "",
        None,
    ]
    headers, lines = [], []
    for i in range(260):
        doc_type = rng.choice([3, 3, 3, 3, 2, 4])
        date = rng.choice(DAYS)
        posted_at = dt.datetime.combine(date, dt.time(23, 59)) + dt.timedelta(
            rng.choice([0, 0, 0, 1, 9, 70, -40])
        )
        headers.append(
            (
                f"D{i}",
                doc_type,
                rng.choice([date] * 20 + [None, dt.date(1900, 1, 1)]),
                rng.choice([posted_at] * 20 + [None]),
            )
        )
        for _ in range(rng.randrange(5)):
            qty = rng.choice(
                [Decimal(rng.randrange(1, 90_000)) / 1000] * 12
                + [Decimal(0), Decimal(-1), None]
            )
            revenue = rng.choice(
                [Decimal(rng.randrange(10**9)) / 10**6] * 40
                + [Decimal(0), Decimal("-7.5"), None]
            )
            doc_number = rng.choice([f"D{i}"] * 30 + [f"d{i}", f"D{i} "])
            site = rng.choice(["N", "n", "", None])
            list_price = rng.choice([Decimal("19.99"), None])
            lines.append(
                (
                    doc_type,
                    doc_number,
                    rng.choice(items),
                    site,
                    rng.choice(units),
                    qty,
                    revenue,
                    list_price,
                )
            )
    headers += [
        ("X", 3, dt.date(2018, 9, 30), dt.datetime(2018, 9, 30)),
        ("X", 1, dt.date(2018, 1, 1), None),
    ]
    edge_cases = [
        ("HALF", "2", "0.000005"),
        ("HALF", "2", "0.000015"),
        ("MINUS-HALF", "2", "-0.000005"),
        ("JUST-UNDER-HALF", "400000000000.000001", "1000000"),
        ("OVERFLOW", "0.000001", "999999999999"),
        ("HUGE", "0.2", "987654321098.765433"),
    ]
    lines += [
        (3, "X", item, "N", "PAIL5", Decimal(qty), Decimal(revenue), None)
        for item, qty, revenue in edge_cases
    ]
    return headers, [
        (7 * line_id, *line) for line_id, line in enumerate(lines + lines[:9])
    ]


def _generate_history(rng: random.Random) -> list[tuple]:
    month_ends = [day for day in DAYS[:-100] if (day + dt.timedelta(1)).day == 1]
    symbols = ["HOT", "B-02", "RETIRED", "NA", "", EDGE_CASE_SYMBOLS[1]]
    rows = [
        (date, symbol, Decimal(rng.randrange(1, 9000)) / 1000)
        for date in month_ends
        for symbol in symbols
        if rng.random() < 0.9
    ]
    edge_cases = [
        (dt.date(2018, 2, 14), "HOT", Decimal(0)),
        (None, "HOT", Decimal(1)),
        (dt.date(2018, 9, 12), None, Decimal(2)),
    ]
    rows = [
        (month_ends[-1], "HOT", None),
        *rows,
        *edge_cases,
        (month_ends[0], "HOT", Decimal(99)),
        (None, None, None),
    ]
    return [(5 * seq, *row) for seq, row in enumerate(rows)]


def _generate_feeds(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def generate_noise(stddev: float) -> list[float]:
        return [rng.gauss(0, stddev) for _ in BUSINESS_DAYS]

    def build_series(
        symbol: str, returns: list[float], row_slice: slice = slice(None)
    ) -> list[tuple]:
        prices = [
            round(50 * math.exp(cum_return), 4) for cum_return in accumulate(returns)
        ]
        return [(day, "", symbol, price) for day, price in zip(BUSINESS_DAYS, prices)][
            row_slice
        ]

    oil_returns = generate_noise(0.02)
    futures = (
        build_series("OIL", oil_returns)
        + build_series(FUTURES[1], generate_noise(0.01), slice(9, None))
        + build_series("oil", generate_noise(0.03), slice(-75))
    )
    futures = [row for row in futures if rng.random() < 0.98] + [
        (BUSINESS_DAYS[40], "", "oil", 0.0)
    ]

    products = [
        *build_series(
            "follower",
            [
                0.8 * ret + eps
                for ret, eps in zip([0, 0, *oil_returns], generate_noise(0.004))
            ],
        ),
        *build_series("FOLLOWER", generate_noise(0.15)),
        *build_series(EDGE_CASE_SYMBOLS[0], generate_noise(0.01), slice(4, None, 5)),
        *build_series(EDGE_CASE_SYMBOLS[1], generate_noise(0.02), slice(20, None, 21)),
        *build_series(EDGE_CASE_SYMBOLS[2], generate_noise(0.02), slice(-8, None)),
        *build_series(EDGE_CASE_SYMBOLS[3], generate_noise(0.02), slice(-9, None)),
        *build_series("fut_mix", generate_noise(0.02), slice(-60, None)),
        *build_series("NA", [0.0] * len(BUSINESS_DAYS), slice(0, None, 50)),
        *((day, "", "0047", 3.5) for day in DAYS if day.weekday() == 5),
        *(
            (BUSINESS_DAYS[i], "", "FOLLOWER", price)
            for i, price in ((70, -1.0), (150, 9000.0), (151, math.nan), (152, None))
        ),
        *(
            (
                dt.date(2018, 3, 11),
                f" 0{rng.randrange(5)}:{rng.randrange(60):02}:07.{i}",
                "follower",
                1.0 + i,
            )
            for i in range(450)
        ),
        (BUSINESS_DAYS[3], "", None, 1.0),
        (BUSINESS_DAYS[3], "", "", 1.0),
        (BUSINESS_DAYS[3], "", "only-infinite", math.inf),
        *(
            (BUSINESS_DAYS[5], suffix, "follower", 777.0)
            for suffix in ("Z", "T24:00", "T00:00:60", "T", "\n", "T00:00:00.0000001")
        ),
    ]

    def to_feed_rows(rows: list[tuple]) -> list[tuple]:
        midnights = [
            "",
            "",
            "",
            " ",
            "T00:00",
            " 00:00:00.000",
            "T00:00:00-05:00",
            "T00:00Z",
        ]
        records = [
            (f"{day}{suffix or rng.choice(midnights)}", symbol, price, day)
            for day, suffix, symbol, price in rows
        ]
        records += [
            (date_text, rows[0][2], 5.0, DAYS[0])
            for date_text in (
                "2018-02-30",
                "2018",
                "2018-1-5",
                "0000-01-01",
                "n/a",
                "",
                None,
            )
        ]
        delays = [1] * 30 + [20, 400]
        return [
            (2 * seq, date_text, symbol, price, day + dt.timedelta(rng.choice(delays)))
            for seq, (date_text, symbol, price, day) in enumerate(records)
        ]

    return to_feed_rows(products), to_feed_rows(futures)


def _generate_quotes(rng: random.Random) -> list[tuple]:
    """Generate two days of quotes spanning a DST transition, skewed so that one series has half of the rows."""
    series_keys = [("fut", "OIL")] * 6 + [
        ("fut", "oil"),
        ("chem", "OIL"),
        ("chem", "P "),
        ("other", "P"),
        ("chem", ""),
        ("chem", None),
    ]
    rows = []
    for i in range(500):
        received_at = dt.datetime(2018, 3, 10, 5) + dt.timedelta(minutes=5 * i)
        quoted_at = received_at - dt.timedelta(
            minutes=rng.choice([0, 0, 0, 5, 10, 900]),
            microseconds=rng.choice([0, 0, 1, 250_000]),
        )
        price = rng.choice([round(rng.uniform(40, 60), 3)] * 30 + [0.0, math.nan, None])
        rows.append(
            (
                11 * i,
                *rng.choice(series_keys),
                rng.choice([quoted_at] * 40 + [None]),
                price,
                received_at,
            )
        )
    return rows + rng.sample(rows, 40)


def _generate_models(rng: random.Random) -> list[tuple]:
    def build_model(symbol: str, lags: int = 5, **overrides: object) -> dict:
        names = [f"lag{lag}_chem_{symbol}" for lag in range(1, lags + 1)]
        for future in FUTURES:
            names += [
                f"{kind}_fut_{future}"
                for kind in (
                    *(f"lag{lag}" for lag in range(lags + 1)),
                    "roll_mean",
                    "roll_std",
                )
            ]
        fields = {
            "symbol": symbol,
            "lags": lags,
            "steps": 1,
            "names": names,
            "mean": [rng.gauss(0, 0.001) for _ in names],
            "var": [0.0] + [rng.uniform(1e-4, 1e-3) for _ in names[1:]],
            "coef": [rng.gauss(0, 0.001) for _ in names],
            "intercept": 0.0001,
            "n_seen": 120,
            "n_updates": 720,
            "last_date": BUSINESS_DAYS[150],
        }
        return fields | {
            key: value(fields[key]) if callable(value) else value
            for key, value in overrides.items()
        }

    models = [
        build_model("follower", coef=[]),
        build_model("follower", lags=3, steps=2),
        build_model("FOLLOWER", last_date=DAYS[-1]),
        build_model("0047", lags=2, steps=2**31 - 1),
        build_model("retired"),
        build_model("fut_mix"),
        build_model("fut_mix", names=lambda names: names[::-1]),
        build_model(EDGE_CASE_SYMBOLS[1], coef=lambda coef: [None, *coef[1:]]),
        build_model(EDGE_CASE_SYMBOLS[2], lags=1),
    ]
    return [(10 * model_id, *fields.values()) for model_id, fields in enumerate(models)]


_UNIT_RULES = [
    (1, "uom_contains", "1800", Decimal(1800)),
    (2, "uom_contains", "DRUM_5", Decimal("30.123457")),
    (3, "item_ends", "02", Decimal(180)),
    (4, "uom_contains", "2.5", Decimal("2.5")),
    (5, "uom_contains", "5", Decimal(5)),
    (6, "uom_contains", "5", Decimal(6)),
    (7, "item_ends", "%", Decimal(1)),
    (-1, "uom_contains", "", Decimal(1)),
    (-2, "uom_contains", None, Decimal(1)),
    (-3, "uom_equals", "EACH", Decimal(1)),
    (-4, None, "EACH", Decimal(1)),
    (-5, "uom_contains", "EACH", Decimal(0)),
    (-6, "uom_contains", "EACH", None),
]

_REQUESTS = [
    ("follower", None, None, None),
    ("follower", "1D", 5, 5),
    ("follower", " 4 8 H", 2, 7),
    ("follower", "+1w", 3, 230),
    ("FOLLOWER", "1440min", 10, 1),
    ("NA", "2d", 2, 2**31 - 1),
    ("0047", "1D", 5, 5),
    (EDGE_CASE_SYMBOLS[2], "1D", 5, 5),
    ("follower", "999999W", 5, 5),
    ("follower", "1D", 2**31 - 1, 5),
    ("follower ", "1D", 5, 5),
    (None, "soon", 0, 0),
    *(
        ("follower", horizon, 5, 5)
        for horizon in ("36h", "0D", "-1D", "", "1.0D", "1000000D", "1D\n")
    ),
    ("follower", "1D", 1, 5),
    ("follower", "1D", 5, 0),
]

_CSV_TEXTS = [
    "date,symbol,price\n2018-01-02,0047,1.5\n2018-01-02,NA,2\n2018-01-02,0047,1.75",
    '\N{BYTE ORDER MARK}"date","symbol","price"\r\n\r\n'
    + '2018-01-02T23:30:00-05:00,"a, ""b"" ", +1e2 \r\n2018-03-11 02:30,x,.5\r\n',
    "\n\nprice,note,symbol,date,price\n"
    + '3,"p, q",0047,2018-01-02,9\n\n"1,204.50",,A,2018-01-03\n4,,A\n \n5.,,A,2018-01-04,1,2',
    "date,symbol,price\n2018-01-02,,1\n2018-01-02,A,NaN\n"
    + "2018-01-02,A,1e999\n2018-01-02,A,1d\n2018-01-02,A,0x10\nsoon,A,1\n,,",
    "date,symbol,price\n",
    "Date,symbol, price\n2018-01-02,A,1\n",
    "date;symbol;price\n2018-01-02;A;1\n",
    "The export is not ready.\n",
    "\N{BYTE ORDER MARK}\r\n\n",
    "",
    None,
    "symbol,date,price\n"
    + "".join(
        f"S{i % 7},{DAYS[i % 90]},{i}\n" + "\n" * (i % 50 == 0) for i in range(900)
    ),
]
