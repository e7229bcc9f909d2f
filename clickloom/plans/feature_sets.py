"""Feature sets used to train the models."""

from clickloom.operators.feature_set import FeatureSet
from clickloom.operators.specs import (
    after,
    cumcount,
    count,
    mean,
    next_gap,
    prev_gap,
    row_count,
    count_distinct,
    var,
)
from clickloom.sources.tables import CODES, VISITOR_KEY

BASE = (*CODES, "hour")

# Far-future sentinel Unix timestamp used as the next-click time for a visitor's last click.
NEXT_CLICK_HORIZON = 3_000_000_000

NEXT_CLICK = next_gap(*VISITOR_KEY, horizon=NEXT_CLICK_HORIZON).named("next_click")
NEXT_GAP = next_gap(*VISITOR_KEY).named("next_gap")
BAND_COUNT = count("channel", "ip", "day", "band")

DISTINCT_AND_RUNNING_COUNTS = (
    count_distinct("channel", "ip"),
    cumcount("ip", "device", "os", "app"),
    count_distinct("hour", "ip", "day"),
    count_distinct("app", "ip"),
    count_distinct("os", "ip", "app"),
    count_distinct("device", "ip"),
    cumcount("ip", "os"),
    count_distinct("app", "ip", "device", "os"),
    count_distinct("channel", "ip", "app"),
    count_distinct("channel", "app", "os"),
    cumcount("ip", "app"),
    cumcount("ip", "device"),
    cumcount("ip", "app", "device"),
    after("ip", "app"),
    after("ip", "app", "device"),
)

MAIN = FeatureSet(
    copied=BASE,
    categories=BASE,
    specs=(
        BAND_COUNT,
        next_gap("ip", wrap_days=True),
        next_gap("ip", "app", wrap_days=True),
        next_gap("app", wrap_days=True),
        next_gap("ip", "os", wrap_days=True),
        next_gap("ip", "os", "device", "app", wrap_days=True),
        *DISTINCT_AND_RUNNING_COUNTS,
        NEXT_CLICK,
        count("channel", "ip", "day", "hour"),
        count("channel", "ip", "app"),
        var("channel", "ip", "app"),
        var("hour", "ip", "app", "os"),
        var("day", "ip", "app", "channel"),
        var("hour", "ip", "app", "channel"),
        var("hour", "ip", "day", "channel"),
    ),
)

_GROUP_CORE = (
    count_distinct("channel", "ip"),
    count_distinct("app", "ip"),
    count_distinct("device", "ip"),
    count_distinct("hour", "ip", "day"),
    count_distinct("os", "ip", "app"),
    count_distinct("channel", "app"),
    count_distinct("app", "ip", "device", "os"),
    cumcount("ip"),
    cumcount("ip", "device", "os"),
    row_count("ip", "day", "hour"),
    row_count("ip", "app"),
    row_count("ip", "app", "os"),
    var("hour", "ip", "app", "os"),
    mean("hour", "ip", "app", "channel"),
)
_CHANNEL_VARIANCES = (
    var("hour", "ip", "day", "channel"),
    var("day", "ip", "app", "channel"),
)
_DEVICE_GAPS = (
    next_gap("ip", "app", "device", "os", "channel", wrap_days=True),
    next_gap("ip", "os", "device", wrap_days=True),
    next_gap("ip", "os", "device", "app", wrap_days=True),
)

GROUP_STATS = FeatureSet(
    copied=BASE,
    categories=BASE,
    specs=(*_GROUP_CORE, *_CHANNEL_VARIANCES, next_gap(*VISITOR_KEY)),
)

GAPS = FeatureSet(
    copied=BASE,
    categories=BASE,
    specs=(
        *_GROUP_CORE,
        *_DEVICE_GAPS,
        prev_gap("ip", "channel", wrap_days=True),
        prev_gap("ip", "os", wrap_days=True),
    ),
)

WIDE_GAPS = FeatureSet(
    copied=BASE,
    categories=(*BASE, "uniq_hour_by_os_device_app_channel"),
    specs=(
        *_GROUP_CORE,
        *_CHANNEL_VARIANCES,
        *_DEVICE_GAPS,
        next_gap("ip", "os", "device", "channel", wrap_days=True),
        next_gap("ip", "os", "device", "app", "hour", wrap_days=True),
        next_gap("ip", "os", "device", "channel", "hour", wrap_days=True),
        next_gap("device", wrap_days=True),
        next_gap("device", "channel", wrap_days=True),
        next_gap("app", "device", "channel", wrap_days=True),
        next_gap("device", "hour", wrap_days=True),
        prev_gap("ip", "channel", wrap_days=True),
        mean("app", "ip", "device", "os"),
        mean("hour", "os", "device", "app", "channel"),
        count_distinct("hour", "os", "device", "app", "channel"),
    ),
)

HOURLY_COUNTS = FeatureSet(
    copied=(*BASE, "wday", "band"),
    categories=(*BASE, "wday"),
    specs=(
        NEXT_CLICK,
        row_count("ip"),
        row_count("os", "device"),
        row_count("os", "app", "channel"),
        row_count("ip", "device"),
        row_count("app", "channel"),
        row_count("ip", "wday", "band"),
        row_count("ip", "wday", "hour"),
        row_count("ip", "os", "wday", "hour"),
        row_count("ip", "app", "wday", "hour"),
        row_count("ip", "device", "wday", "hour"),
        row_count("ip", "app", "os"),
        row_count("wday", "hour", "app"),
    ),
)

SIMPLE_COUNTS = FeatureSet(
    copied=("ip", *CODES, "day", "hour", "minute"),
    categories=("ip", *CODES),
    specs=(
        NEXT_CLICK,
        row_count("ip"),
        row_count("ip", "day", "hour", "minute"),
        row_count("os", "device"),
        row_count("os", "app", "channel"),
        row_count("ip", "day", "hour"),
        row_count("ip", "app"),
        row_count("ip", "app", "os"),
        row_count("ip", "device"),
        row_count("app", "channel"),
    ),
)

NEXT_CLICK_ONLY = FeatureSet(copied=BASE, categories=BASE, specs=(NEXT_CLICK,))

_NEURAL_BASE = (*BASE, "day", "wday")
_EMBEDDED_COUNTS = (
    count("channel", "ip", "day", "hour"),
    count("channel", "ip", "app"),
    count("channel", "ip", "app", "os"),
)
_SCALED_COUNTS = (
    *_EMBEDDED_COUNTS,
    BAND_COUNT,
    count_distinct("channel", "ip"),
    count_distinct("hour", "ip", "day"),
)

NEURAL_EMBEDDING = FeatureSet(
    copied=_NEURAL_BASE,
    categories=(*_NEURAL_BASE, *(spec.name for spec in _EMBEDDED_COUNTS)),
    specs=(*_EMBEDDED_COUNTS, NEXT_GAP),
    mean_imputed=(NEXT_GAP.name,),
)

NEURAL_DENSE = FeatureSet(
    copied=_NEURAL_BASE,
    categories=_NEURAL_BASE,
    specs=(*_SCALED_COUNTS, NEXT_GAP),
    mean_imputed=(NEXT_GAP.name,),
    max_scaled=tuple(spec.name for spec in _SCALED_COUNTS),
)
