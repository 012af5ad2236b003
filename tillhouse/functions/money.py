"""Exact money arithmetic.

Tables store money as doubles, but floating-point sums are order-dependent and lose cent precision as they grow.
Each double is therefore interpreted by its decimal string representation, to 18 places. Values are summed as
decimals, and only the rounded result is cast back to a double.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    floor,
    try_divide,
    try_mod,
    zeroifnull,
)

CENTS, REST = "decimal(38,0)", "decimal(30,18)"

_CENT = Decimal("0.01")

# Below this limit, whole cents can be computed without converting the double to a string, which is much faster.
_LONG_CENTS_LIMIT = "1e13"

# Amounts at or above this limit overflow Spark's 38-digit decimal precision at a scale of 18.
_DECIMAL_LIMIT = "1e20"


@dataclass(frozen=True)
class Money:
    """An amount split into whole ``cents`` and the sub-cent remainder ``rest``, so that neither sum overflows.

    Amounts of 1e20 or more have no cent precision to lose. They are stored in the overflow double ``vast``, so that
    one outlier cannot fail a job. ``cents`` is null for a null amount, and the other components are null when unused.
    """

    cents: Column
    vast: Column
    rest: Column | None = None

    @classmethod
    def of(cls, amount: str) -> Money:
        """Build from the SQL expression ``amount``, a double that may include fractional cents."""
        return cls._split(
            amount,
            f"abs({amount}) < {_LONG_CENTS_LIMIT} AND rint({amount} * 100) / 100 = {amount}",
            "floor",
        )

    @classmethod
    def of_rounded(cls, amount: str) -> Money:
        """Build from the SQL expression ``amount``, a double that is already rounded to cents."""
        money = cls._split(amount, f"abs({amount}) < {_LONG_CENTS_LIMIT}", "round")
        return cls(money.cents, money.vast)

    @classmethod
    def read(cls, prefix: str, with_rest: bool = False) -> Money:
        """Rebuild an amount from the columns produced by :meth:`parts`, or from their sums."""
        return cls(
            col(f"{prefix}_cents"),
            col(f"{prefix}_vast"),
            col(f"{prefix}_rest") if with_rest else None,
        )

    def parts(self, prefix: str) -> dict[str, Column]:
        """Return the component columns keyed by prefixed name. They stay exact when summed repeatedly."""
        return {
            f"{prefix}_{part}": column
            for part, column in vars(self).items()
            if column is not None
        }

    def columns(self, prefix: str) -> list[Column]:
        """Return :meth:`parts` as a list of aliased columns."""
        return [column.alias(alias) for alias, column in self.parts(prefix).items()]

    def sum(self, window: WindowSpec | None = None) -> Money:
        """Sum the amounts as an aggregate or over ``window``. The result is null if there are no values."""
        return self._each(
            lambda part: F.sum(part).over(window) if window else F.sum(part)
        )

    def when(self, condition: Column) -> Money:
        """Return the amount where ``condition`` is true, and null otherwise."""
        return self._each(lambda part: F.when(condition, part))

    def times(self, multiplier: Column | int) -> Money:
        """Multiply the amount by an integer."""
        return self._each(lambda part: part * multiplier)

    def or_zero(self) -> Money:
        """Replace a null amount with 0."""
        return Money(zeroifnull(self.cents), self.vast, self.rest)

    def __sub__(self, other: Money) -> Money:
        def subtract(left: Column | None, right: Column | None) -> Column | None:
            if right is None:
                return left
            return -right if left is None else coalesce(left - right, left, -right)

        return Money(
            self.cents - other.cents,
            subtract(self.vast, other.vast),
            subtract(self.rest, other.rest),
        )

    def rounded(self) -> Column:
        """Return the amount as a double rounded to cents, with ties away from zero."""
        cents = self.cents
        if self.rest is not None:
            cents = F.when(self.rest.isNull(), cents).otherwise(
                F.round(self._half_cents() * Decimal("0.5"))
            )
        return _as_double(cents) + zeroifnull(self.vast)

    def unrounded(self) -> Column:
        """Return the amount as a double, including fractional cents."""
        amount = self.cents * _CENT
        if self.rest is not None:
            exact_amount = amount.try_cast("decimal(21,2)") + self.rest.cast(REST)
            amount = coalesce(exact_amount.cast("double"), amount.cast("double"))
        return amount.cast("double") + zeroifnull(self.vast)

    def per(self, divisor: Column) -> Column:
        """Divide the amount by an integer and round as in :meth:`rounded`. Returns null if ``divisor`` is 0."""
        return _as_double(_divide_half_up(self._half_cents(), divisor)) + zeroifnull(
            try_divide(self.vast, divisor)
        )

    def percent_of(self, denominator: Money) -> Column:
        """Return one rounded amount as a percentage of another, to two decimals, or null if ``denominator`` is 0."""
        exact_pct = _as_double(_divide_half_up(self.cents * 20_000, denominator.cents))
        approx_pct = F.round(try_divide(self.rounded(), denominator.rounded()) * 100, 2)
        return F.when(
            coalesce(self.vast, denominator.vast).isNull(), exact_pct
        ).otherwise(approx_pct)

    @classmethod
    def _split(cls, amount: str, use_fast_path: str, round_func: str) -> Money:
        decimal = f"try_cast({amount} AS DECIMAL(38, 18))"
        return cls(
            expr(
                f"CAST(CASE WHEN {use_fast_path} THEN bigint(rint({amount} * 100)) "
                f"WHEN abs({amount}) >= {_DECIMAL_LIMIT} THEN 0 ELSE {round_func}({decimal}, 2) * 100 END AS {CENTS})"
            ),
            expr(f"CASE WHEN abs({amount}) >= {_DECIMAL_LIMIT} THEN {amount} END"),
            expr(
                f"CASE WHEN NOT ({use_fast_path}) THEN CAST(pmod({decimal}, 0.01) AS DECIMAL(20, 18)) END"
            ),
        )

    def _each(self, transform: Callable[[Column], Column]) -> Money:
        return Money(
            *(None if part is None else transform(part) for part in vars(self).values())
        )

    def _half_cents(self) -> Column:
        """Return the amount in half cents, truncated towards zero. This is enough to round it or a quotient of it."""
        if self.rest is None:
            return self.cents * 2
        remainder_half_cents = zeroifnull(self.rest).cast(REST) * 200
        floored = self.cents * 2 + floor(remainder_half_cents)
        return F.when(floored >= 0, floored).otherwise(
            self.cents * 2 + ceil(remainder_half_cents)
        )


def total(amount: str) -> Column:
    """Return the exact aggregate sum of a SQL expression already rounded to cents, or null if there are no values."""
    return Money.of_rounded(amount).sum().rounded()


def total_or_zero(amount: str) -> Column:
    """Return the aggregate :func:`total`, or 0 if there are no values."""
    return zeroifnull(total(amount))


def to_long_cents(amount: str) -> Column:
    """Return the cents of :meth:`Money.of_rounded` as a long, or null if the amount is large enough to need DECIMAL."""
    return expr(
        f"CASE WHEN abs({amount}) < {_LONG_CENTS_LIMIT} THEN bigint(rint({amount} * 100)) END"
    )


def _divide_half_up(half_units: Column, divisor: Column) -> Column:
    """Round ``half_units / 2 / divisor``, ties away from zero. Subtracting the remainder makes the division exact."""
    return F.round(try_divide(half_units - try_mod(half_units, divisor), divisor) / 2)


def _as_double(cents: Column) -> Column:
    return (cents * _CENT).cast("double")
