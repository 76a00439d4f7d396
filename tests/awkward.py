"""Small tables covering edge cases. All data is synthetic, and the malformed strings are intentional."""

import datetime as dt
import json

import numpy as np

from closebell import schemas
from closebell.queries.common import BENCHMARK
from tests.builders import (
    make_bar,
    day,
    with_load_ids,
    make_manifest,
    make_response,
    make_bar_series,
    prices_from_log_returns,
    weekdays,
)

NAN = float("nan")
FIRST_DAY = "2023-11-01"
SESSIONS = 353
# In code point order, which differs from UTF-16 order for the last two.
EDGE_CASE_TICKERS = ("007", "A&B-C.X", "a.x", "É.X", "Ｚ.X", "𝔸.X")


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = np.random.default_rng(11)
    return {
        "bars": _build_bars(rng),
        "share_class_bars": with_load_ids(
            make_bar_series("CLASS.X", [None, NAN, 0.0, *[1.0, 1.1, 1.05] * 100]) * 2
        ),
        "payloads": _build_payloads(),
        "manifests": _build_manifests(),
        "universe_lines": _with_line_ids(
            {"line": line} for line in _build_universe_lines()
        ),
        "stored_features": _build_stored_features(),
        "report_lines": _with_line_ids(_build_report_lines(rng)),
        "trading_days": [
            {"exchange": exchange, "date": date}
            for exchange in ("X", "01", "X")
            for date in weekdays("2023-12-01", 400)
            if (date.month, date.day) != (12, 25)
        ],
    }


def _with_line_ids(rows) -> list[dict]:
    return [{**row, "line_id": 2**35 + 3 * i} for i, row in enumerate(rows)]


def _build_bars(rng: np.random.Generator) -> list[dict]:
    market_returns = rng.normal(0, 0.015, SESSIONS)

    def simulate_prices(noise_std: float) -> list[float]:
        return np.round(
            prices_from_log_returns(
                market_returns + rng.normal(0, noise_std, SESSIONS)
            ),
            2,
        ).tolist()

    base_prices = simulate_prices(0.004)
    closes = {
        ticker: simulate_prices(0.003 * (i + 1))
        for i, ticker in enumerate(EDGE_CASE_TICKERS)
    } | {
        BENCHMARK: simulate_prices(0),
        "TWIN1.X": base_prices,
        "TWIN2.X": base_prices,
        "SHADOW.X": (
            np.array(base_prices) * rng.lognormal(0, 0.005, SESSIONS)
        ).tolist(),
        "FLAT.X": [19999.99] * SESSIONS,
        "WAKES.X": [0.1] * 300 + [0.3] * 25 + [0.05] * 28,
        "RISES.X": [10.0 + step for step in range(SESSIONS)],
        "SEVENTY.X": [
            100.0 + 4 * (step // 2) + 7 * (step % 2) for step in range(SESSIONS)
        ],
        "BLANK.X": [None] * SESSIONS,
        "DIRTY.X": [
            {0: None, 1: NAN, 2: None, 30: 0.0, 31: -1.0}.get(i % 110, px)
            for i, px in enumerate(base_prices)
        ],
    }
    rows = [
        row
        for ticker, prices in closes.items()
        for row in make_bar_series(ticker, prices, FIRST_DAY)
    ]
    rows += [
        row
        for row in make_bar_series("HOLES.01", simulate_prices(0.01), FIRST_DAY, "01")
        if rng.random() < 0.7
    ]
    rows += make_bar_series("OFF.NONE", simulate_prices(0.01), FIRST_DAY, "NO CALENDAR")
    rows += make_bar_series(
        "OLD.X", simulate_prices(0.01)[:80], "2022-10-03"
    ) + make_bar_series("OLD.X", base_prices[:30], "2025-01-06")
    rows += make_bar_series("AHEAD.X", base_prices[:30], "2025-12-10")
    rows += [
        make_bar("ONCE.X", "2025-03-01", 5.0),
        make_bar("007", "2024-06-08", 1e4),
        make_bar("RISES.X", "2024-12-29", 400.0),
    ]
    for row in rows:
        if row["close"] is not None and rng.random() < 0.97:
            high, low = (row["close"] + 1, row["close"] - 0.04)[
                :: -1 if rng.random() < 0.01 else 1
            ]
            volume = int(
                rng.choice([0, -1, 700, 900, 2**33], p=[0.05, 0.02, 0.4, 0.4, 0.13])
            )
            row |= {
                "open": row["close"] + rng.choice([0.0, 0.5, 2.0]),
                "high": high,
                "low": low,
                "volume": volume,
            }
        if row["ticker"] == "a.x" and row["date"].day != 13:
            row["adjusted_close"] = row["close"] / (
                2 if row["date"] < day("2024-07-01") else 1
            )
        if row["ticker"] == "É.X" and row["date"] >= day("2024-06-15"):
            row["exchange"] = "01"

    delays = rng.choice([0, 20], len(rows), p=[0.98, 0.02])
    arrival_order = np.argsort(
        [row["date"].toordinal() for row in rows] + delays, kind="stable"
    )
    rows = [rows[i] for i in arrival_order]
    duplicates = [rows[i] for i in rng.choice(len(rows), 60, replace=False)]
    corrections = [{**row, "close": 77.0} for row in duplicates[:20]] + [
        {**row, "exchange": "LATE"} for row in duplicates[:3]
    ]
    hot_key_rows = [row for row in rows if row["ticker"] == BENCHMARK][:40] * 60
    return with_load_ids(
        rows + duplicates + corrections + duplicates[10:30] + hot_key_rows
    )


def _build_payloads() -> list[dict]:
    full_bar = {
        "date": "2025-03-08T23:30:00-05:00",
        "open": "1.5",
        "high": 2,
        "low": "NA",
        "close": 1e1,
        "volume": 7.9,
    }
    raw_payloads = [
        json.dumps(
            [
                None,
                3,
                "2025-03-04",
                [{"date": "2025-03-04"}],
                {},
                full_bar,
                {"Date": "2025-03-05"},
            ],
            indent=1,
        ),
        '[{"date": "2025-02-30"}, {"date": 20250304}, {"date": "2025-3-4"}, {"date": "2025-03-11", "close": 1}]',
        '[{"date": "2025-03-09", "open": true, "high": [1], "low": {"a": 1}, "close": "NaN", "volume": 1e30}]',
        '[{"date": "2025-03-09", "close": NaN}]',
        *(
            "[]",
            "",
            "null",
            '{"date": "2025-03-08"}',
            '[{"date": "2025-03-08"}',
            '[{"date": "2025-03-08"}] <hr>',
            None,
        ),
    ]
    bodies = [("007", payload) for payload in raw_payloads] + [
        (
            "NEW.X",
            {
                "2025-03-01": 1.0,
                "2025-03-02": 2.0,
                "2025-03-09": 3.0,
                "2025-03-10": 4.0,
            },
        ),
        (
            "NEW.X",
            '[{"date": "2025-03-02", "close": 9}, {"date": "2025-03-02", "open": 8}]',
        ),
        (
            "OLD.X",
            {
                "2021-05-05": 1.0,
                "2023-06-01": 2.0,
                "2024-12-31": 3.0,
                "2025-01-06": 4.0,
                "2025-03-07": 5.0,
            },
        ),
        ("FLAT.X", {"2025-03-06": 19999.99, "2025-03-07": None}),
        ("É.X", {"2025-03-07": 1.0, "2025-03-08": 2.0}),
        ("BLANK.X", {"2025-03-07": 1.0}),
        ("UNLISTED.X", {"2025-03-07": 1.0}),
    ]
    rows = [
        make_response(2**33 + i, ticker, body)
        for i, (ticker, body) in enumerate(bodies)
    ]
    start = dt.datetime(2025, 2, 20, 23, 59, 59, 999999, tzinfo=dt.UTC)
    gap = dt.timedelta(hours=36)
    epsilon = dt.timedelta(microseconds=1)
    failures = [
        (0 * gap, 429, 1),
        (0 * gap, 429, 4),
        (gap, None, 1),
        (2 * gap + epsilon, 500, 2),
        (2.5 * gap, 404, 1),
    ]
    for i, (offset, status, attempt) in enumerate(failures):
        fields = {
            "http_status": status,
            "attempt": attempt,
            "fetched_at": start + offset,
        }
        rows.append(
            make_response(i, "a.x", '[{"date": "2025-02-03", "note": "é"}]', **fields)
        )
    return rows + rows[::3]


def _build_manifests() -> list[dict]:
    malformed = {
        "a.x": "",
        "É.X": "null",
        "Ｚ.X": '{"max_date": "2025-03-07"',
        "𝔸.X": '[{"max_date": "2025-03-07"}]',
    }
    return [
        make_manifest("007", "2025-03-06T18:00:00"),
        make_manifest("A&B-C.X", "2025-03-09"),
        make_manifest("OLD.X", "2023-01-20"),
        make_manifest("FLAT.X", "2025-03-05"),
        make_manifest("TWIN1.X", "2025-03-07"),
        make_manifest("OFF.NONE", "2025-03-07", "NO CALENDAR"),
        make_manifest("GONE.X", "2025-03-20"),
        make_manifest("BLANK.X", None),
        make_manifest("NEVER.X", ""),
        make_manifest("DIRTY.X", "2025-13-01"),
        *({"ticker": ticker, "body": body} for ticker, body in malformed.items()),
    ]


def _build_universe_lines() -> list[str]:
    dirty_lines = [
        "　FLAT.X ",
        "\tOLD.X\r",
        " 007 ",
        "",
        "  ",
        "# a comment",
        "flat.x",
        "IN SIDE",
    ]
    clean_lines = [
        "NEW.X",
        "BLANK.X",
        "DIRTY.X",
        "WAKES.X",
        "SEVENTY.X",
        "RISES.X",
        "HOLES.01",
        "AHEAD.X",
        "STORED.X",
    ]
    return [*EDGE_CASE_TICKERS, *dirty_lines, *clean_lines, BENCHMARK]


def _build_stored_features() -> list[dict]:
    def make_row(ticker: str, date: str, rsi: float | None, **fields) -> dict:
        defaults = dict.fromkeys(schemas.NUMERIC_FEATURE_COLUMNS, 1.5)
        return {
            "ticker": ticker,
            "exchange": "X",
            "date": day(date),
            **defaults,
            "rsi14": rsi,
            **fields,
        }

    return [
        make_row("007", "2025-01-06", 70.0),
        make_row("007", "2025-01-07", 70.0000000001, px=NAN),
        make_row("a.x", "2025-03-07", NAN),
        make_row("É.X", "2025-02-03", 90.0, rsi_overbought=False, bull_cross=True),
        make_row("Ｚ.X", "2024-05-06", 30.0),
        make_row("𝔸.X", "2025-01-04", None),
        make_row("OLD.X", "2023-01-05", 10.0),
        make_row("STORED.X", "2025-02-03", 10.0, bear_cross=True),
        make_row("STORED.X", "2026-02-03", 50.0),
        make_row("UNLISTED.X", "2025-02-03", 10.0),
    ]


def _build_report_lines(rng: np.random.Generator) -> list[dict]:
    files = {}
    prices = [1.5, "", "nan", "x", "1e3", -2, 0]
    for date in weekdays("2025-02-24", 8):
        tickers = rng.choice(EDGE_CASE_TICKERS, 7)
        flags = rng.choice(["True", "False", "TRUE", ""], (7, 4))
        files[f"meta/reports/{date}_signals.csv"] = [
            ",".join(schemas.SIGNALS_REPORT.names),
            "007,2025-",
        ] + [
            f"{ticker},{date},{px},{bull},{bear},55.5,{overbought},{oversold}"
            for ticker, px, (bull, bear, overbought, oversold) in zip(
                tickers, prices, flags, strict=True
            )
        ]
        statuses = rng.choice(
            ["ok", "stale", "stale", "stale", "stale-1d", "no-data", "sta"], 7
        )
        files[f"meta/runs/{date}_health.csv"] = [
            ",".join(schemas.HEALTH_REPORT.names)
        ] + [
            f"{ticker},2025-02-01,3.0,{status}"
            for ticker, status in zip(tickers, statuses, strict=True)
        ]
    files["meta/reports/2025-01-02_signals.csv"] = [
        ",".join(schemas.SIGNALS_REPORT.names)
    ]
    for invalid_path in (
        "meta/reports/2025-03-09_signals.csv.tmp",
        "meta/reports/2025-04-31_signals.csv",
    ):
        files[invalid_path] = ["007,2025-03-07,1,True,True,1,True,True"]
    return [
        {"path": path, "line": line} for path, lines in files.items() for line in lines
    ]
