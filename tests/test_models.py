"""Test that the models beat simple baselines on holdout data, without data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.plans.code import co_imports
from tallyhouse.plans.code.queries import import_recommendations
from tallyhouse.plans.demand import forecast, queries, segments, top_seller_model
from tallyhouse.plans.retail.queries import offer_uplift
from tallyhouse.plans.retail.shop import estimate_dated_uplift
from tallyhouse.plans.retail.uplift import estimate_uplift
from tallyhouse.plans.wines.price_model import predict_prices
from tallyhouse.plans.wines.queries import wine_price_model
from tallyhouse.sources.archive import last_sale_date
from tallyhouse.sources.tables import SCHEMAS, read_table
from tests.comparison import collect_sorted_rows


def root_mean_square(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


def make_archive_row(product_name, day_offset, units, hour=12):
    timestamp = datetime(2024, 1, 1, hour) + timedelta(days=day_offset)
    return timestamp, product_name, units, Decimal(1), timestamp.date()


def overwrite_holdout_units(archive_df, holdout_days):
    is_holdout = col("time_stamp").cast("date") > last_sale_date(
        archive_df
    ) - timedelta(holdout_days)
    return archive_df.withColumn(
        "units_sold", when(is_holdout, 1000).otherwise(col("units_sold"))
    )


def test_price_model_beats_mean_baseline_without_leakage(spark, data_dir):
    wines_df = read_table(spark, data_dir, "winery_stored")
    log_prices = {
        wine.id: math.log(wine.price) for wine in wines_df.filter("price > 0").collect()
    }
    result = wine_price_model(spark, data_dir).collect()
    train_mean = np.mean(
        [log_prices[row.id] for row in result if row.subset == "train"]
    )
    holdout = [
        (log_prices[row.id], math.log(row.predicted_price))
        for row in result
        if row.subset == "test"
    ]
    assert len(result) == wines_df.count() and all(
        0 < row.predicted_price < math.inf for row in result
    )
    assert root_mean_square(
        y - y_pred for y, y_pred in holdout
    ) <= 0.65 * root_mean_square(y - train_mean for y, _ in holdout)

    is_test = col("id") % 5 == 0
    perturbed_df = predict_prices(
        wines_df.withColumn("price", col("price") * when(is_test, 9).otherwise(1)),
        is_test,
    )
    assert dict(perturbed_df.drop("subset").collect()) == pytest.approx(
        {row.id: row.predicted_price for row in result}
    )


def test_price_model_handles_one_or_zero_training_rows(frame):
    wines_df = frame(
        SCHEMAS["winery_stored"],
        [(1, *[None] * 5, Decimal(8)), (2, "a", "b", "c", "d", 2**31 - 1, None)],
    )
    expected_price = pytest.approx(8)
    assert collect_sorted_rows(predict_prices(wines_df, lit(False))) == [
        (1, "train", expected_price),
        (2, "unpriced", expected_price),
    ]
    assert collect_sorted_rows(predict_prices(wines_df, lit(True))) == [
        (1, "test", None),
        (2, "unpriced", None),
    ]


def test_forecast_beats_zero_and_seasonal_naive_baselines_without_leakage(
    spark, data_dir, tables
):
    daily_totals = tables.sql(
        "SELECT product_name, time_stamp::DATE, sum(units_sold) FROM sales_archive GROUP BY ALL"
    ).fetchall()
    units = defaultdict(int, {(name, day): total for name, day, total in daily_totals})
    result = queries.product_demand_forecast(spark, data_dir).collect()
    horizon_start = min(row.sale_date for row in result)
    assert len(result) == 14 * len(
        {
            name
            for name, day, _ in daily_totals
            if name is not None and day < horizon_start
        }
    )
    assert all(
        row.actual_units == units[row[:2]] and 0 <= row.forecast_units < math.inf
        for row in result
    )

    def predict_seasonal_naive(row):
        return units[
            row.product_name,
            horizon_start + timedelta((row.sale_date - horizon_start).days % 7 - 7),
        ]

    rmse = root_mean_square(row.actual_units - row.forecast_units for row in result)
    assert rmse < root_mean_square(row.actual_units for row in result)
    assert rmse < root_mean_square(
        row.actual_units - predict_seasonal_naive(row) for row in result
    )

    perturbed_result = forecast.backtest(
        overwrite_holdout_units(read_table(spark, data_dir, "sales_archive"), 14)
    ).collect()
    assert {row[:2]: row[3] for row in perturbed_result} == pytest.approx(
        {row[:2]: row[3] for row in result}
    )


def test_forecast_tracks_constant_and_weekly_demand_and_is_non_negative(frame):
    sales = [make_archive_row("steady", day, 4) for day in range(154)]
    sales += [make_archive_row("mondays", day, 70) for day in range(0, 154, 7)]
    sales += [
        make_archive_row("returns", 3, -5),
        make_archive_row("even", 3, -5),
        make_archive_row("even", 4, 5),
        make_archive_row("new", 150, 1),
    ]
    result = (
        forecast.backtest(frame(SCHEMAS["sales_archive"], sales))
        .orderBy("sale_date")
        .collect()
    )
    forecasts = {
        name: [row.forecast_units for row in result if row.product_name == name]
        for name, *_ in result
    }
    assert forecasts.keys() == {"steady", "mondays", "returns", "even"}
    assert (
        forecasts["steady"] == pytest.approx([4] * 14)
        and forecasts["returns"] == [0] * 14
    )
    assert result[0].sale_date == date(2024, 5, 20) and forecasts["mondays"][
        0
    ] > 2 * max(forecasts["mondays"][1:7])


def test_segments_explain_variance_in_hourly_profiles(spark, data_dir, tables):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    counts = tables.sql(
        "SELECT product_name, hour(time_stamp), count(*) FROM sales_archive GROUP BY ALL"
    )
    for name, hour, line_count in counts.fetchall():
        hourly_counts[name][hour] = line_count
    result = queries.product_demand_segments(spark, data_dir).collect()
    expected = {
        name: (h.sum(), h.argmax())
        for name, h in hourly_counts.items()
        if name is not None and h.sum() >= 30
    }
    assert {
        row.product_name: (row.line_count, row.peak_hour) for row in result
    } == expected

    def sum_squared_deviations(rows):
        profiles = np.array(
            [hourly_counts[row.product_name] / row.line_count for row in rows]
        )
        return np.square(profiles - profiles.mean(axis=0)).sum()

    assert {row.segment for row in result} == {0, 1, 2, 3}
    assert sum(
        sum_squared_deviations([row for row in result if row.segment == s])
        for s in range(4)
    ) <= 0.6 * sum_squared_deviations(result)


def test_identical_profiles_share_segment_with_fewer_profiles_than_segments(frame):
    sales = [make_archive_row("a", 0, 1, hour=8)] * 30 + [
        make_archive_row("b", 0, 1, hour=8)
    ] * 40
    sales += [make_archive_row("c", 0, 1, hour=20)] * 30
    a, b, c = (
        segments.segment_by_hours(frame(SCHEMAS["sales_archive"], sales), starts=1)
        .sort("product_name")
        .collect()
    )
    assert a.segment == b.segment != c.segment


def test_top_seller_classifier_meets_auc_threshold_without_leakage(spark, data_dir):
    result = queries.top_seller_classifier(spark, data_dir).collect()
    positive_scores, negative_scores = (
        [row.probability for row in result if row.was_top == label]
        for label in (True, False)
    )
    assert all(0 <= score <= 1 for score in positive_scores + negative_scores)
    assert (
        np.mean(
            [
                (pos > neg) + (pos == neg) / 2
                for pos in positive_scores
                for neg in negative_scores
            ]
        )
        >= 0.8
    )

    perturbed_df = top_seller_model.backtest(
        overwrite_holdout_units(read_table(spark, data_dir, "sales_archive"), 7)
    )
    assert dict(perturbed_df.drop("was_top").collect()) == pytest.approx(
        {row[0]: row.probability for row in result}
    )


def test_top_seller_classifier_falls_back_to_base_rate_without_training_signal(frame):
    sales = [
        make_archive_row("old", 0, 1),
        make_archive_row("old", 200, 95),
        make_archive_row("gone", 1, -1),
        make_archive_row("new", 199, 95),
    ]
    inactive_product, old_product = (
        top_seller_model.backtest(frame(SCHEMAS["sales_archive"], sales))
        .sort("product_name")
        .collect()
    )
    assert (inactive_product.was_top, old_product.was_top) == (False, True)
    assert 0 < inactive_product.probability == old_product.probability < 0.1


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    imports = dict(
        co_imports.imported_packages(read_table(spark, data_dir, "source_files"))
        .dropna()
        .collect()
    )
    train_imports = {
        file_id: packages[:-1] if len(packages) >= 5 else packages
        for file_id, packages in imports.items()
    }
    file_counts = Counter(
        package for packages in train_imports.values() for package in packages
    )
    popularity_ranking = sorted(
        file_counts, key=lambda package: (-file_counts[package], package)
    )
    result = import_recommendations(spark, data_dir).collect()
    assert {row[0]: row.hidden_package for row in result} == {
        file_id: p[-1] for file_id, p in imports.items() if len(p) >= 5
    }
    hits = baseline_hits = 0
    for file_id, holdout_package, recommended in result:
        candidates = [
            package
            for package in popularity_ranking
            if package not in train_imports[file_id]
        ]
        assert len(set(recommended) & set(candidates)) == len(recommended) <= 10
        hits += holdout_package in recommended
        baseline_hits += holdout_package in candidates[:10]
    assert hits >= 1.25 * baseline_hits


def test_holdout_only_package_is_not_recommended(frame):
    contents = [
        "".join(f"import {package}.X;\n" for package in packages)
        for packages in ("abcdea", "abcde", "af")
    ]
    files_df = frame(
        "file_id bigint, content string", [*enumerate(contents), (9, None)]
    )
    assert collect_sorted_rows(co_imports.backtest_recommendations(files_df)) == [
        (0, "e", ["f"]),
        (1, "e", ["f"]),
    ]


def test_recommends_all_missing_packages_for_files_with_many_imports(frame):
    common_packages = [f"common{n}" for n in range(30)]
    imports = [(n, common_packages + [f"rare{n}"] * (n < 3)) for n in range(40)]
    result = co_imports.recommend_packages(
        frame("file_id bigint, packages array<string>", imports)
    ).collect()
    assert {row.file_id: set(row.recommended) for row in result} == {
        file_id: {"rare0", "rare1", "rare2"} - set(packages)
        for file_id, packages in imports
    }


def test_placebo_uplift_is_insignificant_despite_many_unsold_products(frame):
    rng = random.Random(6)
    archive = []
    sales = []
    offers = [("never sold", "unseen"), ("0", None)]
    for n in range(1000):
        archive.append(
            make_archive_row(
                f"product {n}", rng.randrange(60), baseline := rng.randint(40, 250)
            )
        )
        offers += [(f" 0{n}", "placebo")] * (n % 2)
        if rng.random() > 0.3:
            sales.append(
                (str(n), f"product {n}", round(baseline * rng.uniform(0.8, 1.2)))
            )
    unnamed, placebo, unseen = (
        estimate_uplift(
            frame("product_id string, product_name string, quantity bigint", sales),
            frame("product_id string, offer_name string", offers),
            frame(SCHEMAS["sales_archive"], archive),
        )
        .sort("offer_name")
        .collect()
    )
    assert abs(placebo.extra_units) < 3 * placebo.standard_error < 0.1 * placebo.units
    assert placebo.unlinked_products == 500 - sum(int(sale[0]) % 2 for sale in sales)
    assert (
        placebo.products
        == placebo.matched_products
        + placebo.unlinked_products
        + placebo.incomparable_products
    )
    assert (unnamed.products, unseen.unlinked_products, unseen.extra_units) == (
        1,
        1,
        None,
    )


def test_dated_uplift_controls_for_baseline_demand_and_seasonality(frame):
    rng = np.random.default_rng(7)
    start_date = date(2024, 1, 1)
    sales = []
    offers = []
    for product_id in range(150):
        offer_name = ["works", "useless", None][product_id % 3]
        offers += (
            [(product_id, offer_name, 10, start_date + timedelta(20), None)]
            if offer_name
            else []
        )
        for day in range(30):
            rate = (
                (6 if offer_name else 2)
                * (3 if day >= 20 else 1)
                * (1.3 if offer_name == "works" and day >= 20 else 1)
            )
            sales += (
                [(product_id, start_date + timedelta(day), units)]
                if (units := int(rng.poisson(rate)))
                else []
            )
    products = [(product_id, "toys") for product_id in range(90)]
    input_dfs = map(
        frame,
        map(SCHEMAS.get, ("shop_sales", "shop_offers", "shop_products")),
        (sales, offers, products),
    )
    placebo, effective = estimate_dated_uplift(*input_dfs).sort("offer_name").collect()
    assert effective.product_days == effective.matched_days == 500
    assert (placebo.uplift, effective.uplift) == pytest.approx((0, 0.3), abs=0.08)


def test_uplift_recovers_true_effect_despite_growth_in_high_volume_products(frame):
    rng = random.Random(5)
    archive = []
    sales = []
    offers = []
    true_effect = 0
    for n in range(600):
        baseline = rng.randint(130, 250) if n % 2 else rng.randint(33, 60)
        offer_name = rng.choices(
            ["works", "useless", None], [4, 4, 2] if n % 2 else [1, 1, 8]
        )[0]
        counterfactual_units = baseline * (2 if n % 2 else 1) * rng.uniform(0.8, 1.2)
        extra_units = round(0.3 * counterfactual_units) if offer_name == "works" else 0
        true_effect += extra_units
        archive.append(make_archive_row(f"product {n}", 0, baseline))
        sales.append(
            (str(n), f"product {n}", round(counterfactual_units) + extra_units)
        )
        offers += [(str(n), offer_name)] * 2 if offer_name else []
    sales.append(("new", "new product", 5000))
    offers.append(("new", "works"))
    placebo, effective = (
        estimate_uplift(
            frame("product_id string, product_name string, quantity bigint", sales),
            frame("product_id string, offer_name string", offers),
            frame(SCHEMAS["sales_archive"], archive),
        )
        .sort("offer_name")
        .collect()
    )
    assert effective.products == effective.matched_products + 1
    assert (
        abs(effective.extra_units - true_effect)
        < 3 * effective.standard_error
        < true_effect / 3
    )
    assert abs(placebo.extra_units) < 3 * placebo.standard_error


def test_uplift_is_reported_with_standard_error_per_offer(spark, data_dir):
    result = offer_uplift(spark, data_dir).filter("matched_products > 0").collect()
    assert len(result) == len({row.offer_name for row in result}) > 1
    assert all(
        row.extra_units == pytest.approx(row.units - row.expected_units)
        for row in result
    )
    assert all(row.standard_error > 0 for row in result)
