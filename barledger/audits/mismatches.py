"""Detect feed closes that conflict with another provider or with the series' stored history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    last,
    lit,
    ln,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from barledger.functions.dates import seconds_between, time_slot
from barledger.functions.frames import sql, stack, with_column_no_pushdown
from barledger.functions.parsing import parse_number
from barledger.functions.windows import preceding_frame, simple_return, series_window
from barledger.operators.records import with_date
from barledger.scaling.hot_keys import hot_key_rows, salted_join
from barledger.schemas import (
    BAR_KEY,
    BAR_TYPES,
    BAR_JOIN_KEY,
    SERIES_JOIN_KEY,
    DOUBLE,
    LONG,
    TIMESTAMP,
)
from barledger.sources.scratch import Materializer, materialize

QUOTE_TYPES = dict(record_id=LONG, **BAR_TYPES, close=DOUBLE, sent_at=TIMESTAMP)

PAIRING_WINDOW_SECONDS = 3 * 3600
SPREAD_TOLERANCE = 0.001
MAX_PLAUSIBLE_MOVE = 0.15

_BAND_KEY = ["provider_symbol", "trading_date", "slot", "provider", "band"]
_PRICE_KEY = [*_BAND_KEY, "close"]
_OTHER_SLOT_KEY = ["provider_symbol", "trading_date", "other_slot"]
_OTHER_BAND_KEY = [*_OTHER_SLOT_KEY, "other_provider", "other_band"]
_OTHER_PRICE_KEY = [*_OTHER_BAND_KEY, "other_close"]
_BAND_PAIR_KEY = list(dict.fromkeys(_BAND_KEY + _OTHER_BAND_KEY))


def get_valid_quotes(feed: DataFrame) -> DataFrame:
    """Return records with a valid date and a finite, positive close. Other fields are unchecked."""
    parsed = with_column_no_pushdown(
        with_date(feed), "close", parse_number("close_text")
    )
    valid_quotes = parsed.filter(
        "trading_date IS NOT NULL AND close > 0 AND close < double('inf')"
    )
    return valid_quotes.selectExpr(*QUOTE_TYPES)


def find_price_jumps(
    feed: DataFrame, curated: DataFrame, max_move: float = MAX_PLAUSIBLE_MOVE
) -> DataFrame:
    """Find feed records whose close moved more than ``max_move`` from the prior curated close.

    The prior close is the series' latest from an earlier date. This as-of lookup runs once per
    distinct feed bar, using a window over the union of feed keys and curated bars.
    """
    quotes = get_valid_quotes(feed)
    feed_keys = quotes.selectExpr(*BAR_KEY, "true AS is_pushed").distinct()
    stored_close = expr(
        "if(close IS NULL, NULL, struct(trading_date AS prior_date, close))"
    )
    prior_closes = (
        stack(feed_keys, curated.select(*BAR_KEY, "close"))
        .repartition(*SERIES_JOIN_KEY)
        .groupBy(BAR_JOIN_KEY)
        .agg(*sql("max(is_pushed) AS is_pushed", "max(close) AS close"))
        .withColumn(
            "prior",
            last(stored_close, ignorenulls=True).over(preceding_frame(series_window())),
        )
        .filter("is_pushed")
        .selectExpr(*BAR_KEY, "prior.prior_date", "prior.close AS prior_close")
    )
    return (
        salted_join(quotes, prior_closes, BAR_JOIN_KEY, spread_by="record_id")
        .withColumn("move", simple_return("close", "prior_close"))
        .filter(F.abs("move") > max_move)
        .select("record_id", *BAR_KEY, "close", "prior_date", "prior_close", "move")
        .distinct()
    )


def build_sent_at_filter(quotes: DataFrame) -> Column:
    """Build a ``sent_at`` range filter for records that could duplicate or pair with ``quotes``.

    The predicate is pushed down to the scan, so a batch is not compared with the full feed history.
    """
    sent_seconds = unix_seconds("sent_at")
    min_sent, max_sent = quotes.agg(F.min(sent_seconds), F.max(sent_seconds)).first()
    if min_sent is None:
        return lit(False)
    bounds = [min_sent - PAIRING_WINDOW_SECONDS, max_sent + PAIRING_WINDOW_SECONDS + 1]
    return col("sent_at").between(*[timestamp_seconds(lit(bound)) for bound in bounds])


def find_mismatches(
    new_quotes: DataFrame,
    known_quotes: DataFrame,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return distinct pairs of conflicting new and known quotes sent within the pairing window.

    A join on symbol and date would be quadratic for frequently quoted symbols. Instead, only
    distinct prices are compared, and the conflicting ones are joined back to their records.
    """
    price_band = floor(ln("close") / (SPREAD_TOLERANCE / 4))
    bin_columns = {
        "slot": time_slot("sent_at", PAIRING_WINDOW_SECONDS),
        "band": price_band,
    }
    left = new_quotes.withColumns(bin_columns)
    right = known_quotes.withColumns(bin_columns)
    conflicts = _find_conflicting_prices(
        left.select(_PRICE_KEY).distinct(),
        right.select(_PRICE_KEY).distinct(),
        materializer,
    )
    conflicting_quotes = salted_join(left, conflicts, _PRICE_KEY, spread_by="record_id")
    other_quotes = right.select(*_PRICE_KEY, "record_id", "sent_at")
    other_quotes = other_quotes.toDF(
        *_OTHER_PRICE_KEY, "other_record_id", "other_sent_at"
    )
    pairs = salted_join(
        other_quotes, conflicting_quotes, _OTHER_PRICE_KEY, spread_by="other_record_id"
    ).filter(
        F.abs(seconds_between("sent_at", "other_sent_at")) <= PAIRING_WINDOW_SECONDS
    )
    ordered_pair_exprs = [
        f"if(provider {comparison} other_provider, {column}, other_{column}) AS {name}_{suffix}"
        for suffix, comparison in [("a", "<"), ("b", ">")]
        for name, column in [
            ("record", "record_id"),
            ("provider", "provider"),
            ("close", "close"),
        ]
    ]
    spread_sql = f"{_spread('other_close')} AS spread"
    return pairs.selectExpr(
        "provider_symbol", "trading_date", *ordered_pair_exprs, spread_sql
    ).distinct()


def _find_conflicting_prices(
    left_prices: DataFrame, right_prices: DataFrame, materializer: Materializer
) -> DataFrame:
    """Pair each left price with other providers' conflicting prices in the same or adjacent slots.

    Prices are binned into narrow bands, and two bands are joined only if their min/max prices
    conflict. Each band is first filtered to prices that conflict with the other's min or max, so a
    single outlier cannot cause a cross join of two large bands. To handle skew, the larger band is
    salted across tasks and the smaller is replicated.
    """
    band_pairs = materializer(
        _find_conflicting_bands(left_prices, right_prices), "disputed-bands"
    )
    (max_band_size,) = band_pairs.selectExpr(
        "nvl(max(greatest(prices, other_prices)), 0)"
    ).first()
    num_salts = ceil(
        greatest("prices", "other_prices")
        / (hot_key_rows(left_prices.sparkSession) + 1)
    )

    def filter_and_salt(
        prices: DataFrame, columns: list[str], other_prefix: str, is_larger: str
    ) -> DataFrame:
        *band_key, close_column = columns
        candidates = salted_join(
            prices.toDF(*columns),
            band_pairs,
            band_key,
            spread_by=close_column,
            at_most=max_band_size,
        )
        max_spread = greatest(
            *[
                expr(_spread(other_prefix + bound, close_column))
                for bound in ("lowest", "highest")
            ]
        )
        hashed_salt = array(pmod(xxhash64(close_column), num_salts))
        salts = when(expr(is_larger), hashed_salt).otherwise(
            sequence(lit(0), num_salts - 1)
        )
        conflicting_prices = candidates.filter(max_spread > SPREAD_TOLERANCE)
        return conflicting_prices.select(
            *_BAND_PAIR_KEY, close_column, explode(salts).alias("salt")
        )

    left = filter_and_salt(left_prices, _PRICE_KEY, "other_", "prices >= other_prices")
    right = filter_and_salt(right_prices, _OTHER_PRICE_KEY, "", "prices < other_prices")
    price_pairs = left.join(right, [*_BAND_PAIR_KEY, "salt"]).drop("salt")
    return price_pairs.filter(expr(_spread("other_close")) > SPREAD_TOLERANCE)


def _find_conflicting_bands(
    left_prices: DataFrame, right_prices: DataFrame
) -> DataFrame:
    """Find cross-provider band pairs with conflicting prices in the same or adjacent time slots."""
    band_stats = sql(
        "min(close) AS lowest", "max(close) AS highest", "count(*) AS prices"
    )
    other_bands = right_prices.groupBy(_BAND_KEY).agg(*band_stats)
    other_bands = other_bands.toDF(
        *_OTHER_BAND_KEY, "other_lowest", "other_highest", "other_prices"
    )
    max_spread = expr("greatest(highest / other_lowest, other_highest / lowest) - 1")
    return (
        left_prices.groupBy(_BAND_KEY)
        .agg(*band_stats)
        .withColumn("other_slot", expr("explode(sequence(slot - 1, slot + 1))"))
        .join(other_bands, _OTHER_SLOT_KEY)
        .filter(
            (col("provider") != col("other_provider")) & (max_spread > SPREAD_TOLERANCE)
        )
    )


def _spread(other_column: str, close_column: str = "close") -> str:
    return f"greatest({close_column}, {other_column}) / least({close_column}, {other_column}) - 1"
