"""Column expressions, all built from Spark's own functions so they stay in generated code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from payaudit.contract import MONEY, STRONG_AUTH_TYPES

# Twelve Unicode decimal digits, optionally followed by one final line feed (the citizen-ID rule).
CCCD_PATTERN = r"\A\p{Nd}{12}\n?\z"
# Twelve ASCII digits and nothing else.
CCCD_STRICT_PATTERN = r"\A[0-9]{12}\z"
# Comparison for unique columns: Unicode root collation at primary strength
# (case, accents and character width ignored; blanks and other characters count).
UNIQUE_COLLATION = "UNICODE_CI_AI"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cccd_valid(c: str | Column, strict: bool = False) -> Column:
    """True when the value is a well-formed citizen ID; NULL counts as invalid."""
    pattern = CCCD_STRICT_PATTERN if strict else CCCD_PATTERN
    return F.coalesce(col(c).rlike(pattern), F.lit(False))


def collation_key(c: str | Column, collation: str | None = UNIQUE_COLLATION) -> Column:
    return col(c) if collation is None else F.collate(col(c), collation)


def is_strong(auth_type: str | Column, strong: Sequence[str] = STRONG_AUTH_TYPES) -> Column:
    """Exact comparison against the strong authentication types; NULL is not strong."""
    return F.coalesce(col(auth_type).isin(*strong), F.lit(False))


def off_list(c: str | Column, allowed: Sequence[str]) -> Column:
    """A non-NULL value not exactly in the list (case, blanks and Unicode form count)."""
    return col(c).isNotNull() & ~col(c).isin(*allowed)


def out_of_range(c: str | Column, lo: int, hi: int) -> Column:
    return col(c).isNotNull() & ~col(c).between(lo, hi)


def too_long(c: str | Column, width: int) -> Column:
    """Longer than `width` Unicode code points."""
    return col(c).isNotNull() & (F.char_length(col(c)) > width)


def money_misfit(c: str | Column) -> Column:
    """A non-NULL amount whose exact value needs more than 13 integer digits or 2 decimals."""
    fitted = col(c).try_cast(MONEY)
    return col(c).isNotNull() & (fitted.isNull() | (fitted != col(c)))


_EPOCH = "1970-01-01 00:00:00"


def event_time(wall_clock: str | Column) -> Column:
    """A wall-clock (timestamp_ntz) column as the TIMESTAMP that streaming watermarks need.

    The instant is the wall-clock time read as UTC, whatever the session time zone, so hourly and
    daily windows on it start on the data's own whole hours and midnights.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col(wall_clock))
    return F.timestamp_micros(micros)


def wall_clock(event: str | Column) -> Column:
    """Back from event_time to the wall-clock timestamp_ntz."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(event)), F.lit(_EPOCH).cast("timestamp_ntz"))


def hour_of(c: str | Column) -> Column:
    """The whole hour that a wall-clock time lies in."""
    into = F.pmod(F.unix_micros(event_time(c)), F.lit(3_600_000_000))
    return F.timestamp_add("MICROSECOND", -into, col(c))


def draw(seed: int, label: str, *keys: str | Column) -> Column:
    """A reproducible 64-bit draw from the seed, a label naming the choice, and the row's keys.

    It depends only on its inputs, never on partitioning, so generated rows are the same on any
    cluster size.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(label), *[col(k) for k in keys])


def below(h: Column, n: int | Column) -> Column:
    """A value in 0..n-1 from a draw."""
    return F.pmod(h, n if isinstance(n, Column) else F.lit(int(n)))


def chance(h: Column, p: float) -> Column:
    """True with probability p."""
    scale = 1 << 40
    return below(h, scale) < F.lit(int(round(p * scale)))


def pick(h: Column, options: Sequence[str]) -> Column:
    """One of the options, uniformly."""
    return F.element_at(F.array(*[F.lit(o) for o in options]), (below(h, len(options)) + 1).cast("int"))


def digits(h: Column, n: int) -> Column:
    """n ASCII digits, leading zeros kept."""
    if n <= 18:
        return F.lpad(below(h, 10 ** n).cast("string"), n, "0")
    raise ValueError("at most 18 digits from one draw")


def uuid_text(source: Column) -> Column:
    """Lower-case UUID text (8-4-4-4-12 hex digits): the MD5 of `source`, shaped as a UUID.

    Give it the seed and the row's own key to get values that differ for every key.
    """
    hx = F.md5(source.cast("string"))
    return F.concat_ws("-", F.substring(hx, 1, 8), F.substring(hx, 9, 4), F.substring(hx, 13, 4),
                       F.substring(hx, 17, 4), F.substring(hx, 21, 12))
