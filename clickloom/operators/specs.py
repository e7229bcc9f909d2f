"""Specifications for per-click features.

The helpers derive a feature's name from its definition: ``count_distinct("channel", "ip", "app")``
defines ``uniq_channel_by_ip_app``, the number of distinct channels per ip and app.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column

VALUE_OPS = frozenset({"count", "uniq", "mean", "var", "skew"})
ORDERED_OPS = frozenset({"before", "after", "next", "prev"})
OPS = VALUE_OPS | ORDERED_OPS | {"rows", "freq", "custom"}


@dataclass(frozen=True)
class FeatureSpec:
    """A feature computed over rows grouped by ``keys``. The result is null if any key is null.

    ``rows`` is the group's row count and ``freq`` is its fraction of all rows. ``count``, ``uniq``,
    ``mean``, ``var`` and ``skew`` aggregate the non-null values of the ``value`` column, and are
    null if no column is given. ``before`` and ``after`` count preceding and following rows.
    ``next`` and ``prev`` are the seconds until the next row and since the previous row, modulo one
    day if ``wrap_days`` is set. ``horizon`` is the Unix timestamp used when there is no next row.
    ``custom`` applies ``aggregate()``.
    """

    name: str
    op: str
    keys: tuple[str, ...]
    value: str | None = None
    wrap_days: bool = False
    horizon: int | None = None
    aggregate: Callable[[], Column] | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", tuple(self.keys))
        if self.op not in OPS:
            raise ValueError(
                f"{self.name}: unknown op {self.op!r}; use one of {sorted(OPS)}"
            )
        if not self.keys:
            raise ValueError(f"{self.name}: a feature needs at least one key")
        if (self.op == "custom") != (self.aggregate is not None):
            raise ValueError(
                f"{self.name}: the op 'custom', and no other, takes an aggregate"
            )

    @property
    def measure(self) -> "FeatureSpec":
        """The underlying computation in canonical form, shared by equivalent specs."""
        op = "rows" if self.op == "freq" else self.op
        value = self.value if op in VALUE_OPS else None
        return FeatureSpec(
            "", op, tuple(sorted(set(self.keys))), value, aggregate=self.aggregate
        )

    @property
    def is_defined(self) -> bool:
        """False if the op requires a value column and none is set."""
        return self.value is not None or self.op not in VALUE_OPS

    def named(self, name: str) -> "FeatureSpec":
        """Return a copy of this spec with the given name."""
        return replace(self, name=name)

    def self_named(self) -> "FeatureSpec":
        """Return a copy of this spec with a name derived from its op, value column and keys."""
        value = self.measure.value
        prefix = f"{self.op}_{value}" if value else self.op
        return replace(self, name=f"{prefix}_by_{'_'.join(self.keys)}", value=value)


def _make_spec(
    op: str, keys: tuple[str, ...], column: str | None = None, **options
) -> FeatureSpec:
    return FeatureSpec(op, op, keys, column, **options).self_named()


def row_count(*keys: str) -> FeatureSpec:
    """Return a spec for the number of rows in the group."""
    return _make_spec("rows", keys)


def freq(*keys: str) -> FeatureSpec:
    """Return a spec for the group's row count divided by the total row count."""
    return _make_spec("freq", keys)


def count(column: str, *keys: str) -> FeatureSpec:
    """Return a spec for the number of non-null values in the group."""
    return _make_spec("count", keys, column)


def count_distinct(column: str, *keys: str) -> FeatureSpec:
    """Return a spec for the exact number of distinct non-null values in the group."""
    return _make_spec("uniq", keys, column)


def mean(column: str, *keys: str) -> FeatureSpec:
    """Return a spec for the mean of the group's values."""
    return _make_spec("mean", keys, column)


def var(column: str, *keys: str) -> FeatureSpec:
    """Return a spec for the sample variance of the group's values."""
    return _make_spec("var", keys, column)


def skew(column: str, *keys: str) -> FeatureSpec:
    """Return a spec for the bias-corrected skewness of the group's values."""
    return _make_spec("skew", keys, column)


def cumcount(*keys: str) -> FeatureSpec:
    """Return a spec for the number of preceding rows in the group."""
    return _make_spec("before", keys)


def after(*keys: str) -> FeatureSpec:
    """Return a spec for the number of following rows in the group."""
    return _make_spec("after", keys)


def next_gap(
    *keys: str, wrap_days: bool = False, horizon: int | None = None
) -> FeatureSpec:
    """Return a spec for the seconds until the next row in the group."""
    return _make_spec("next", keys, wrap_days=wrap_days, horizon=horizon)


def prev_gap(*keys: str, wrap_days: bool = False) -> FeatureSpec:
    """Return a spec for the seconds since the previous row in the group."""
    return _make_spec("prev", keys, wrap_days=wrap_days)


def custom(name: str, aggregate: Callable[[], Column], *keys: str) -> FeatureSpec:
    """Return a spec for a custom aggregate, such as ``lambda: F.max("hour") - F.min("hour")``."""
    return FeatureSpec(name, "custom", keys, aggregate=aggregate)
