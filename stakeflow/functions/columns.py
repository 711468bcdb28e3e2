"""Scalar column expressions: encodings, units and exact decimal ratios."""

from __future__ import annotations

import datetime as dt

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOVELACE_PER_ADA = 1_000_000
# Epochs per year: 365 days / 5-day epochs, as an integer.
EPOCHS_PER_YEAR = 73

ADA = T.DecimalType(20, 6)
_HEX_POLICY = re.compile(r"[0-9a-fA-F]{56}")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_lower(c: str | Column) -> Column:
    """Lower-case hexadecimal text of a binary column; empty bytes give ''."""
    return F.lower(F.hex(col(c)))


def utf8_text(c: str | Column) -> Column:
    """Binary as UTF-8 text, NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(col(c).cast("string"))


def utf8_text_strict(c: str | Column) -> Column:
    """Binary as UTF-8 text; invalid bytes fail the query."""
    return F.validate_utf8(col(c).cast("string"))


def wall_time(moment: dt.datetime) -> Column:
    """``moment`` as a timestamp without zone, the same in every session; one with a zone is taken to UTC first."""
    if moment.tzinfo:
        moment = moment.astimezone(dt.UTC).replace(tzinfo=None)
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def flag(condition: Column) -> Column:
    """1 where the condition holds, 0 where it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def policy_bytes(policy_hex: str) -> bytes:
    """Validate a 28-byte policy id given as 56 hex digits (any case)."""
    if not isinstance(policy_hex, str) or not _HEX_POLICY.fullmatch(policy_hex):
        raise ValueError(f"policy must be 56 hexadecimal digits, got {policy_hex!r}")
    return bytes.fromhex(policy_hex)


def to_ada(c: str | Column) -> Column:
    """Lovelace to ADA, exactly, as decimal(20,6)."""
    return (col(c).cast(T.DecimalType(26, 6)) / F.lit(LOVELACE_PER_ADA)).cast(ADA)


def to_lovelace_units(c: str | Column, scale: int = 6) -> Column:
    """Unscaled integer of a decimal with ``scale`` places (1.5 at scale 6 -> 1500000)."""
    return (col(c) * F.lit(10 ** scale)).cast(T.DecimalType(38, 0))


def ratio_half_up(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places, exactly.

    Spark's decimal division keeps only a few places once precision runs out,
    and rounding that result again rounds twice. Here the quotient is split
    into an integer part and a remainder, and the remainder's digits come from
    one integer division, so the only rounding is the final one. Both inputs
    must be non-negative integers (decimal scale 0) and the denominator
    positive; the integer part must fit in a long. Returns ``decimal(38, scale)``.
    """
    wide = T.DecimalType(38, 0)
    n = col(numerator).cast(wide)
    d = col(denominator).cast(wide)
    # The decimal quotient is rounded, so its floor may be one too large;
    # a negative remainder says so and is corrected.
    guess = F.floor(n / d).cast(T.DecimalType(22, 0))
    rest0 = (n - guess * d).cast(wide)
    whole = F.when(rest0 < 0, guess - F.lit(1)).otherwise(guess).cast(T.DecimalType(22, 0))
    rest = F.when(rest0 < 0, rest0 + d).otherwise(rest0).cast(wide)
    digits = integral_div((rest * F.lit(2 * 10 ** scale) + d).cast(wide), (d * F.lit(2)).cast(wide))
    if scale == 0:
        return (whole + digits).cast(T.DecimalType(38, 0))
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(T.DecimalType(scale, scale))
    value = whole + digits.cast(T.DecimalType(20, 0)) * unit
    return value.cast(T.DecimalType(38, scale))


def integral_div(n: Column, d: Column) -> Column:
    """Truncating division of decimals or integers, as a long (Spark's ``div``)."""
    return F.call_function("div", n, d)


def annual_return(reward: str | Column, stake: str | Column, scale: int = 15) -> Column:
    """reward * 73 / stake rounded half up; 0 when stake is not positive.

    NULL reward with positive stake gives NULL.
    """
    return (F.when(col(stake) > 0,
                   ratio_half_up(col(reward) * F.lit(EPOCHS_PER_YEAR), col(stake), scale))
            .otherwise(F.lit(0).cast(T.DecimalType(38, scale))))


def ratio_half_up_sql(numerator: str, denominator: str, scale: int) -> str:
    """DuckDB text of :func:`ratio_half_up`, computed in 128-bit integers."""
    unit = f"cast('{Decimal(1).scaleb(-scale)}' as decimal({scale + 1},{scale}))" if scale else "1"
    n = f"cast({numerator} as hugeint)"
    d = f"cast({denominator} as hugeint)"
    q = f"((2 * {n} * {10 ** scale} + {d}) // (2 * {d}))"
    return f"cast(cast({q} as decimal(38,0)) * {unit} as decimal(38,{scale}))"
