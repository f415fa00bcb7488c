"""Build planning metrics, rankings and report text from forecast records.

A record is one SKU's forecast: ``points``, ``holdout_errors`` and product attributes. Report
functions take ``metrics``, the output of ``with_metrics``. ``scope`` lists the key columns that
identify one set of forecasts, and defaults to the run key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from tillcast.functions import arrays
from tillcast.functions.formatting import (
    display_name,
    grouped,
    money,
    one_decimal,
    short_decimal,
    whole,
)
from tillcast.functions.rounding import to_cents, exact_mean2, exact_sum2, round2
from tillcast.operators.ordering import first_rows, plan_ordering
from tillcast.operators.runs import run_dates, run_in_force
from tillcast.operators.series import SERIES_ORDER, history_tail
from tillcast.operators.skew import HotGroups, find_hot_groups
from tillcast.settings import CURRENCY, DEFAULT_CATEGORY, HORIZON, TOP_SKUS, WEEK
from tillcast.sources.scratch import materialize

RUN_KEY = ("run_date",)
REVENUE_ORDER = ("forecast_revenue IS NULL", "-forecast_revenue", "sku_id")
UNITS_ORDER = ("-total_units", *REVENUE_ORDER)

# Week-over-week change: the threshold in percent, and the minimum baseline in units per day.
TREND_PERCENT, TREND_FLOOR = 8, 1e-6
DIRECTION_PERCENT, DIRECTION_FLOOR = 5, 1.0

_WEEK_IN_CENTS = WEEK * 100


def with_forecast_totals(records: DataFrame) -> DataFrame:
    """Add ``total_units`` and ``forecast_revenue`` over the forecast horizon."""
    totals = records.withColumn(
        "total_units", round2(arrays.total(col("points.units")))
    )
    return totals.withColumn(
        "forecast_revenue", round2(col("total_units") * col("unit_price"))
    )


def with_errors(records: DataFrame) -> DataFrame:
    """Add the rounded holdout ``mae`` and ``rmse``, and the unrounded MAE as ``typical_error``."""
    errors = col("holdout_errors")
    return records.withColumn(
        "typical_error", arrays.mean_absolute(errors)
    ).withColumns(
        {
            "mae": round2(col("typical_error")),
            "rmse": round2(arrays.root_mean_square(errors)),
        }
    )


def with_trend(records: DataFrame) -> DataFrame:
    """Add weekly unit totals in hundredths, their relative change ``delta``, and a ``trend``."""
    weekly_totals = {
        "week_1_cents": to_cents(arrays.total(F.slice("points.units", 1, WEEK))),
        "week_2_cents": to_cents(arrays.total(F.slice("points.units", 1 + WEEK, WEEK))),
    }
    return records.withColumns(weekly_totals).withColumns(
        {"delta": _weekly_change(TREND_FLOOR), "trend": trend_label()}
    )


def with_metrics(records: DataFrame) -> DataFrame:
    """Add all total, error and trend metrics. Spark prunes any unused columns."""
    return with_trend(with_errors(with_forecast_totals(records)))


def materialize_metrics(records: DataFrame) -> DataFrame:
    """Materialize the metrics, without the array columns, for reuse across reports."""
    return materialize(
        with_metrics(records).drop("points", "holdout_errors"), "figures"
    )


def trend_label() -> Column:
    return _label_change(TREND_PERCENT, TREND_FLOOR, "rising", "softening", "stable")


def overall_errors() -> list[Column]:
    """Return aggregate expressions for the unweighted means of the rounded MAE and RMSE."""
    return [exact_mean2(col(name)).alias(f"overall_{name}") for name in ("mae", "rmse")]


def trend_insight(records: DataFrame) -> DataFrame:
    """Add all metrics and an ``insight`` sentence describing the trend and typical error."""
    advice = when(col("trend") == "softening", "; plan a promotion or hold less stock")
    sentence = format_string(
        "Demand for %s is %s, with a typical forecast error of %s units a day%s.",
        display_name(),
        "trend",
        one_decimal(col("typical_error")),
        advice.otherwise(""),
    )
    return with_metrics(records).withColumn("insight", sentence)


def week_over_week(records: DataFrame) -> DataFrame:
    """Add each week's daily mean, the percentage change ``pct`` and its ``direction``.

    Uses a lower threshold than ``trend``, but a higher baseline floor to dampen low-volume SKUs.
    """
    return with_trend(records).withColumns(
        {
            "week_1_mean": col("week_1_cents") / _WEEK_IN_CENTS,
            "week_2_mean": col("week_2_cents") / _WEEK_IN_CENTS,
            "pct": _weekly_change(DIRECTION_FLOOR) * 100,
            "direction": _label_change(
                DIRECTION_PERCENT, DIRECTION_FLOOR, "up", "down", "flat"
            ),
        }
    )


def rank_by_revenue(metrics: DataFrame, scope: Sequence[str] = RUN_KEY) -> DataFrame:
    """Add ``place``, the 1-based rank by descending forecast revenue, with ties broken by SKU."""
    return plan_ordering(metrics, scope, REVENUE_ORDER).scan(metrics, position="place")


def planning_board(
    metrics: DataFrame, scope: Sequence[str] = RUN_KEY, also: Sequence[str] = ()
) -> DataFrame:
    """Rank every record by forecast revenue, both overall and within its category."""
    columns = (
        "sku_name",
        "category",
        "total_units",
        "forecast_revenue",
        "mae",
        "trend",
        *also,
    )
    category_ordering = plan_ordering(metrics, (*scope, "category"), REVENUE_ORDER)
    ranked = category_ordering.scan(
        rank_by_revenue(metrics, scope), position="category_place"
    )
    return ranked.select(*scope, "sku_id", "place", "category_place", *columns)


def restock_priorities(
    metrics: DataFrame, scope: Sequence[str] = RUN_KEY, top_n: int = TOP_SKUS
) -> DataFrame:
    """Return the top SKUs by forecast units, with ``overall_mae`` as a daily safety buffer."""
    buffers = metrics.groupBy(*scope).agg(*overall_errors())
    return (
        first_rows(metrics, scope, UNITS_ORDER, top_n)
        .join(buffers, list(scope))
        .select(
            *scope, "place", "sku_id", "sku_name", "total_units", "trend", "overall_mae"
        )
    )


def revenue_leader(metrics: DataFrame, scope: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return the SKU with the highest forecast revenue and its share of the total."""
    leaders = metrics.groupBy(*scope).agg(
        _top_by_revenue("sku_id", "sku_name", "forecast_revenue", "trend").alias(
            "leader"
        ),
        exact_sum2(col("forecast_revenue")).alias("all_sku_revenue"),
    )
    share = try_divide("leader.forecast_revenue", "all_sku_revenue")
    return leaders.select(
        *scope, "leader.*", "all_sku_revenue", share.alias("revenue_share")
    )


def planning_brief(
    metrics: DataFrame, scope: Sequence[str] = RUN_KEY, top_n: int = TOP_SKUS
) -> DataFrame:
    """Format a summary line for each of the top SKUs by forecast revenue."""
    units = whole(col("total_units"))
    revenue = money(col("forecast_revenue"))
    line = format_string(
        "• %s: %s units · %s · %s", display_name(), units, revenue, "trend"
    )
    return first_rows(metrics, scope, REVENUE_ORDER, top_n).select(
        *scope,
        "place",
        "sku_id",
        "total_units",
        "forecast_revenue",
        line.alias("brief_line"),
    )


def portfolio_kpis(metrics: DataFrame, scope: Sequence[str] = RUN_KEY) -> DataFrame:
    """Aggregate KPIs across all SKUs, as numeric values and display text."""
    totals = metrics.groupBy(*scope).agg(
        count("*").alias("skus"),
        exact_sum2(col("total_units")).alias("all_sku_units"),
        exact_sum2(col("forecast_revenue")).alias("all_sku_revenue"),
        *overall_errors(),
        _top_by_revenue(display_name().alias("name"))["name"].alias("top_sku"),
    )
    return totals.fillna(0, subset=["all_sku_units", "all_sku_revenue"]).select(
        *scope,
        "skus",
        "all_sku_units",
        "all_sku_revenue",
        grouped(col("all_sku_units")).alias("units_text"),
        money(col("all_sku_revenue")).alias("revenue_text"),
        "overall_mae",
        "overall_rmse",
        "top_sku",
    )


def kpi_cards(metrics: DataFrame, scope: Sequence[str] = RUN_KEY) -> DataFrame:
    """Format the KPIs as four labelled dashboard cards. Null values are displayed as a dash."""
    cards = [
        ("Forecast units", col("units_text"), f"All SKUs over the next {HORIZON} days"),
        ("Forecast revenue", col("revenue_text"), "Those units at each SKU's price"),
        (
            "Typical error",
            short_decimal(col("overall_mae")),
            "Backtest MAE, units a day",
        ),
        ("Revenue leader", col("top_sku"), "The SKU expected to earn the most"),
    ]
    card_structs = (
        struct(
            lit(card_no).alias("card_no"),
            lit(label).alias("label"),
            coalesce(value, lit("—")).alias("value"),
            lit(hint).alias("hint"),
        )
        for card_no, (label, value, hint) in enumerate(cards, start=1)
    )
    return portfolio_kpis(metrics, scope).select(*scope, inline(array(*card_structs)))


def category_outlook(metrics: DataFrame, scope: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return totals, trend counts and the top SKU per category. See ``planning_board`` for SKUs."""
    top_sku = _top_by_revenue("sku_id", "sku_name")
    return metrics.groupBy(*scope, "category").agg(
        count("*").alias("skus"),
        exact_sum2(col("total_units")).alias("category_units"),
        exact_sum2(col("forecast_revenue")).alias("category_revenue"),
        count_if(col("trend") == "rising").alias("rising_skus"),
        count_if(col("trend") == "softening").alias("softening_skus"),
        top_sku["sku_id"].alias("top_sku_id"),
        top_sku["sku_name"].alias("top_sku_name"),
    )


def digest_heading() -> Column:
    """Build the array of digest header lines from ``overall_mae`` and ``overall_rmse``."""
    return array(
        concat(lit("Overall MAE: "), short_decimal(col("overall_mae"))),
        concat(lit("Overall RMSE: "), short_decimal(col("overall_rmse"))),
        lit(f"Horizon: {HORIZON} days"),
        lit(""),
        lit("SKU forecasts:"),
    )


def digest_line() -> Column:
    """Format a record's attributes and metrics as one digest line."""
    return format_string(
        f"- %s (%s, %s): next-{HORIZON}d units=%s, revenue={CURRENCY}%s, MAE=%s, insight=%s",
        display_name(),
        "sku_id",
        coalesce("category", lit(DEFAULT_CATEGORY)),
        *(
            short_decimal(col(name))
            for name in ("total_units", "forecast_revenue", "mae")
        ),
        "trend",
    )


def forecast_context(metrics: DataFrame, scope: Sequence[str] = RUN_KEY) -> DataFrame:
    """Render forecasts as numbered text lines: a header, then the SKUs ranked by revenue."""
    header = (
        metrics.groupBy(*scope)
        .agg(*overall_errors())
        .select(*scope, posexplode(digest_heading()).alias("offset", "line_text"))
        .selectExpr(*scope, "offset + 1 AS line_no", "line_text")
    )
    header_line_count = 5
    body = rank_by_revenue(metrics, scope).select(
        *scope,
        (col("place") + header_line_count).alias("line_no"),
        "sku_id",
        digest_line().alias("line_text"),
    )
    return body.unionByName(header, allowMissingColumns=True)


def sku_detail(records: DataFrame, sku_id: str) -> DataFrame:
    """Return records and metrics for an exact ``sku_id`` match, or no rows if it is unknown."""
    return trend_insight(records.filter(col("sku_id") == sku_id))


def serve_lookups(lookups: DataFrame, records: DataFrame) -> DataFrame:
    """Join each lookup to its SKU's details from the run that was active at request time."""
    active_run = run_in_force("requested_at", run_dates(records)).alias("run_date")
    requests = lookups.select("lookup_id", active_run, "sku_id").distinct()
    columns = (
        "sku_name",
        "category",
        "points",
        "total_units",
        "forecast_revenue",
        "mae",
    )
    details = with_metrics(records).select(*RUN_KEY, "sku_id", *columns)
    joined = find_hot_groups(lookups, ["sku_id"]).join(
        requests, details, spread_by=["lookup_id"], on=(*RUN_KEY, "sku_id"), how="left"
    )
    return joined.select(
        "lookup_id", *RUN_KEY, isnotnull("points").alias("found"), *columns
    )


def demand_timeline(
    daily: DataFrame, run_records: DataFrame, hot_skus: HotGroups
) -> DataFrame:
    """Build the ``chart_series`` for one run, including the sales history before each forecast."""
    starts = run_records.select(
        "sku_id", col("points")[0]["sale_date"].alias("forecast_from")
    )
    prior_sales = hot_skus.join(daily, starts, SERIES_ORDER).filter(
        "sale_date < forecast_from"
    )
    return chart_series(run_records.join(history_tail(prior_sales), "sku_id", "left"))


def chart_series(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Explode each record's ``history``, followed by its forecast, into one row per point.

    The last actual is repeated as a forecast value so that the two chart lines connect.
    """
    points = records.selectExpr(
        *scope,
        "sku_id",
        "coalesce(array_size(history), 0) AS sales",
        "posexplode(if(history IS NULL, points, concat(history, points))) AS (offset, point)",
    )
    return points.selectExpr(
        *scope,
        "sku_id",
        "offset + 1 AS pos",
        "point.sale_date",
        "if(offset < sales, point.units, NULL) AS actual",
        "if(offset >= sales - 1, point.units, NULL) AS forecast",
    )


def _top_by_revenue(*columns: str | Column) -> Column:
    """Return an aggregate selecting ``columns`` from the top record by forecast revenue."""
    return min_by(struct(*columns), expr(f"struct({', '.join(REVENUE_ORDER)})"))


def _weekly_base(floor: float) -> Column:
    return greatest("week_1_cents", lit(floor * _WEEK_IN_CENTS))


def _weekly_change(floor: float) -> Column:
    return (col("week_2_cents") - col("week_1_cents")) / _weekly_base(floor)


def _label_change(
    threshold_pct: int, floor: float, up: str, down: str, flat: str
) -> Column:
    """Label the weekly change. Compares whole numbers, so exactly ``threshold_pct`` is ``flat``."""
    change = (col("week_2_cents") - col("week_1_cents")) * 100
    threshold = _weekly_base(floor) * threshold_pct
    return when(change > threshold, up).when(change < -threshold, down).otherwise(flat)
