"""Test forecasts from stored models against a non-vectorized reference implementation."""

import math
import statistics
from datetime import timedelta
from fractions import Fraction
from functools import cache
from types import SimpleNamespace

import pytest

from tests import brute_force as slow
from tests.builders import (
    make_dataframe,
    random_weights,
    read_rows,
    series,
    make_weight_rows,
)
from tests.comparing import assert_same_rows, collect_rows
from tillcast.models.network import unpack_weights
from tillcast.models.scoring import Network
from tillcast.models.store import load_network
from tillcast.operators import forecasting
from tillcast.operators.series import series_profiles
from tillcast.queries import forecasts, streams


@cache
def world(data_dir: str) -> SimpleNamespace:
    sales = read_rows(data_dir, "retail_sales")
    models = slow.models(read_rows(data_dir, "model_weights"))
    skus = []
    for sku_id, rows in slow.group_series(sales, 28).items():
        units = slow.get_units(rows)
        scaler = slow.fit_scaler(units)
        backtest = slow.forecast_recursively(models["live"], units[:-14], scaler)
        forecast = list(
            map(slow.round2, slow.forecast_recursively(models["live"], units, scaler))
        )
        forecast_dates = [
            rows[-1]["sale_date"] + timedelta(step) for step in range(1, 15)
        ]
        mae, rmse = slow.errors(backtest, units[-14:])
        skus.append(
            SimpleNamespace(
                id=sku_id,
                rows=rows,
                units=units,
                fitted=scaler,
                replayed=backtest,
                future=forecast,
                days=forecast_dates,
                mae=mae,
                rmse=rmse,
            )
        )
    return SimpleNamespace(sales=sales, models=models, live=models["live"], skus=skus)


def exact_mean(values) -> float:
    return float(round(statistics.mean(Fraction(str(value)) for value in values), 2))


def test_score_windows(spark, data_dir):
    reference, expected = world(data_dir), []
    for sku_id, rows in slow.group_series(reference.sales, 20).items():
        mean, scale = slow.fit_scaler(slow.get_units(rows))
        for row, (x, y) in zip(rows[14:], slow.windows(slow.get_units(rows))):
            y_hat = slow.forward_pass(reference.live, x)
            expected.append(
                dict(line_id=row["line_id"], sku_id=sku_id, y=y, y_hat=y_hat)
                | dict(predicted_units=max(0.0, y_hat * scale + mean))
            )
    assert_same_rows(forecasts.score_windows(spark, data_dir), expected)


def test_recursive_forecast(spark, data_dir):
    expected = [
        dict(sku_id=sku.id, step=n + 1, sale_date=sku.days[n], units=sku.future[n])
        for sku in world(data_dir).skus
        for n in range(14)
    ]
    assert_same_rows(forecasts.recursive_forecast(spark, data_dir), expected)


def test_recursive_backtest(spark, data_dir):
    expected = [
        dict(sku_id=sku.id, step=n + 1, sale_date=row["sale_date"])
        | dict(actual=row["units_sold"], predicted=sku.replayed[n])
        for sku in world(data_dir).skus
        for n, row in enumerate(sku.rows[-14:])
    ]
    assert_same_rows(forecasts.recursive_backtest(spark, data_dir), expected)


def test_sku_error_metrics(spark, data_dir):
    expected = [
        dict(
            sku_id=sku.id,
            sku_name=sku.rows[0]["sku_name"],
            category=sku.rows[0]["category"],
        )
        | dict(mae=slow.round2(sku.mae), rmse=slow.round2(sku.rmse))
        | dict(avg_daily_units=exact_mean(sku.units))
        for sku in world(data_dir).skus
    ]
    assert_same_rows(forecasts.sku_error_metrics(spark, data_dir), expected)


def test_model_summary(spark, data_dir):
    reference = world(data_dir)
    sorted_series = sorted(slow.group_series(reference.sales, 20).items())
    pooled = [
        window
        for _, rows in sorted_series
        for window in slow.windows(slow.get_units(rows))
    ]
    train_size = len(pooled) * 4 // 5
    abs_errors = [
        abs(slow.forward_pass(reference.live, x) - y) for x, y in pooled[train_size:]
    ]
    expected = {
        "model_name": "live",
        "window_size": 14,
        "horizon_days": 14,
        "train_windows": train_size,
        "test_windows": len(pooled) - train_size,
        "skus": len(reference.skus),
        "overall_mae": exact_mean(slow.round2(sku.mae) for sku in reference.skus),
        "overall_rmse": exact_mean(slow.round2(sku.rmse) for sku in reference.skus),
        "scaled_test_mae": round(statistics.fmean(abs_errors), 4),
    }
    assert_same_rows(forecasts.model_summary(spark, data_dir), [expected])


def test_reloaded_models_match_original_predictions(spark, data_dir):
    reference, expected = world(data_dir), []
    for sku_id, rows in slow.group_series(reference.sales, 20).items():
        scaler = slow.fit_scaler(slow.get_units(rows))
        for name, model in reference.models.items():
            (next_units,) = slow.forecast_recursively(
                model, slow.get_units(rows), scaler, steps=1
            )
            expected.append(
                dict(
                    model_name=name,
                    sku_id=sku_id,
                    mean_units=scaler[0],
                    scale=scaler[1],
                )
                | dict(next_units=next_units, weight_count=19_009)
            )
    assert_same_rows(forecasts.save_and_reload_model(spark, data_dir), expected)


def test_store_level_forecast(spark, data_dir):
    reference, expected = world(data_dir), []
    for (sku_id, store_id), rows in slow.group_series(
        reference.sales, 28, per_store=True
    ).items():
        units = slow.get_units(rows)
        forecast = list(
            map(
                slow.round2,
                slow.forecast_recursively(
                    reference.live, units, slow.fit_scaler(units)
                ),
            )
        )
        expected.append(
            dict(
                sku_id=sku_id,
                store_id=store_id,
                units=forecast,
                total_units=sum(forecast),
            )
            | dict(first_forecast_date=rows[-1]["sale_date"] + timedelta(1))
        )
    assert_same_rows(forecasts.store_level_forecast(spark, data_dir), expected)


def test_rolling_origin_backtest(spark, data_dir):
    reference, expected = world(data_dir), []
    for (sku_id, store_id), rows in slow.group_series(
        reference.sales, 28, per_store=True
    ).items():
        units = slow.get_units(rows)
        for fold, end in enumerate(range(len(units) - 14, 13, -14), start=1):
            predicted = slow.forecast_recursively(
                reference.live, units[:end], slow.fit_scaler(units[:end])
            )
            mae, rmse = slow.errors(predicted, units[end : end + 14])
            expected.append(
                dict(sku_id=sku_id, store_id=store_id, fold=fold, mae=mae, rmse=rmse)
                | dict(origin_date=rows[end - 1]["sale_date"])
            )
    assert_same_rows(forecasts.rolling_origin_backtest(spark, data_dir), expected)


def test_compare_forecasters(spark, data_dir):
    reference, expected = world(data_dir), []
    for sku in reference.skus:
        history = sku.units[:-14]
        predictions = {
            name: slow.forecast_recursively(model, history, sku.fitted)
            for name, model in reference.models.items()
        }
        predictions |= {"last_value": history[-1:] * 14, "last_week": history[-7:] * 2}
        maes = {
            name: slow.errors(p, sku.units[-14:])[0] for name, p in predictions.items()
        }
        expected += [
            dict(
                sku_id=sku.id,
                forecaster=name,
                mae=mae,
                is_best=mae <= min(maes.values()) + 1e-6,
            )
            for name, mae in maes.items()
        ]
    assert_same_rows(forecasts.compare_forecasters(spark, data_dir), expected)


def test_forecast_intervals(spark, data_dir):
    skus, expected = world(data_dir).skus, []
    for n in range(14):
        residuals = sorted(
            (sku.units[n - 14] - sku.replayed[n]) / sku.fitted[1] for sku in skus
        )
        low, high = (
            residuals[math.ceil(decile * len(skus) / 10) - 1] for decile in (1, 9)
        )
        expected += [
            dict(sku_id=sku.id, step=n + 1, sale_date=sku.days[n], units=sku.future[n])
            | dict(lower_units=max(0.0, sku.future[n] + low * sku.fitted[1]))
            | dict(upper_units=max(0.0, sku.future[n] + high * sku.fitted[1]))
            for sku in skus
        ]
    assert_same_rows(forecasts.forecast_intervals(spark, data_dir), expected)


def test_published_bundle(spark, data_dir):
    skus = {sku.id: sku for sku in world(data_dir).skus}
    published = collect_rows(forecasts.publish_forecast_bundle(spark, data_dir))
    expected = []
    for sku in skus.values():
        first_row, total = sku.rows[0], slow.round2(sum(sku.future))
        week1, week2 = (
            sum(Fraction(str(u)) for u in week)
            for week in (sku.future[:7], sku.future[7:])
        )
        change = (week2 - week1) * 100
        trend = (
            "rising"
            if change > 8 * week1
            else "softening" if change < -8 * week1 else "stable"
        )
        expected.append(
            {
                name: first_row[name]
                for name in ("sku_id", "sku_name", "category", "unit_price")
            }
            | {
                "history": [
                    dict(sale_date=r["sale_date"], units=r["units_sold"])
                    for r in sku.rows[-60:]
                ],
                "forecast": [
                    dict(sale_date=d, units=u) for d, u in zip(sku.days, sku.future)
                ],
                "total_units": total,
                "forecast_revenue": first_row["unit_price"]
                and slow.round2(total * first_row["unit_price"]),
                "mae": slow.round2(sku.mae),
                "rmse": slow.round2(sku.rmse),
                "trend": trend,
            }
        )
    expected.sort(
        key=lambda r: (
            r["unit_price"] is None,
            -(r["forecast_revenue"] or 0),
            r["sku_id"],
        )
    )
    for row in published:
        insight = row.pop("insight")
        assert row["trend"] in insight and f"{skus[row['sku_id']].mae:.1f}" in insight
    assert_same_rows(
        published, [row | {"place": rank} for rank, row in enumerate(expected, start=1)]
    )


def test_resumed_refresh_matches_uninterrupted_run(spark, small_data):
    reference = world(small_data)
    totals = {sku.id: sum(sku.future) for sku in reference.skus}
    expected = [
        dict(sku_id=sku_id, feature_rows=len(rows), features_attempt=1)
        | dict(forecast_rows=14 * (sku_id in totals), total_units=totals.get(sku_id))
        | dict(forecasts_attempt=2 if sku_id in totals else None)
        for sku_id, rows in slow.group_series(reference.sales, 1).items()
    ]
    assert_same_rows(forecasts.resume_refresh(spark, small_data), expected)


def test_streaming_forecasts_match_batch_forecasts(spark, data_dir):
    expected = [
        dict(
            sku_id=sku.id,
            row_count=len(sku.rows),
            first_forecast_date=sku.days[0],
            units=sku.future,
        )
        for sku in world(data_dir).skus
    ]
    assert_same_rows(streams.stream_forecast_refresh(spark, data_dir), expected)


def test_negative_prediction_is_clipped_to_zero_before_next_step(spark):
    weights = random_weights(3)
    unpack_weights(weights)["out_bias"][0] -= 0.5
    units = [0, 0, 0, 9, 0, 0, 1] * 4
    expected = slow.forecast_recursively(
        unpack_weights(weights), units, slow.fit_scaler(units)
    )
    assert 0 in expected[:-1] and any(expected[expected.index(0) :])

    profiles_df = series_profiles(
        make_dataframe(spark, "retail_sales", series("tea", units))
    )
    steps = (
        forecasting.forecast(profiles_df, Network(weights)).orderBy("step").collect()
    )
    assert [step.units for step in steps] == list(map(slow.round2, expected))


def test_load_network_rejects_incomplete_or_unknown_model(spark):
    weights_df = make_dataframe(
        spark, "model_weights", make_weight_rows("live", random_weights(1))[:-1]
    )
    with pytest.raises(ValueError, match="lacks out_bias"):
        load_network(weights_df, "live")
    with pytest.raises(ValueError, match="no stored model named 'other'"):
        load_network(weights_df, "other")
