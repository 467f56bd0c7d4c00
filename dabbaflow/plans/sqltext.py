"""SQL fragments used to write the DuckDB statements that check the reports.

Each report module keeps its checking statement as a top-level constant
next to the report.  These helpers spell the shared pieces once: clock text
parsing, elapsed time and exact half-away-from-zero rounding of quotients.
"""

CLOCK_RE = r"^\s*([0-9]{1,2}:[0-5][0-9]:[0-5][0-9])\s*$"


def clock_text(col: str) -> str:
    core = f"regexp_extract({col}, '{CLOCK_RE}', 1)"
    return (f"(CASE WHEN {core} <> '' AND CAST(split_part({core}, ':', 1) AS INTEGER) <= 23 "
            f"THEN lpad({core}, 8, '0') END)")


def clock_seconds(col: str) -> str:
    t = clock_text(col)
    return (f"(CAST(substr({t}, 1, 2) AS INTEGER) * 3600 + CAST(substr({t}, 4, 2) AS INTEGER) * 60 "
            f"+ CAST(substr({t}, 7, 2) AS INTEGER))")


def elapsed(order_col: str, delivery_col: str) -> str:
    return f"((({clock_seconds(delivery_col)} - {clock_seconds(order_col)}) % 86400 + 86400) % 86400)"


def delivered(col: str) -> str:
    return f"coalesce(lower({col}) = 'delivered', false)"


def round_div(num: str, den: str, places: int, precision: int) -> str:
    """round(num / den, places) half away from zero, on integer num and den."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    units = f"(sign({n}) * ((2 * abs({n}) * {10 ** places} + {d}) // NULLIF(2 * {d}, 0)))"
    step = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({units} AS DECIMAL(18,0)) * {step} AS DECIMAL({precision},{places}))"


def percent(part: str, whole: str, places: int = 2, precision: int = 20) -> str:
    return round_div(f"100 * ({part})", whole, places, precision)


def cents(money: str) -> str:
    return f"CAST(({money}) * 100 AS HUGEINT)"
