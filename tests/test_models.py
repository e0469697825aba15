"""Test model fits against brute-force references, and predictions against holdout data."""

import math
from collections import Counter
from datetime import timedelta
from itertools import product
from statistics import fmean
from string import ascii_lowercase

import numpy as np
import pytest

from shelfspark.models import distributions, forecasts, regression
from shelfspark.models.articles import assign_article_ids, build_master_catalog
from shelfspark.models.keywords import discover_title_keywords
from shelfspark.models.sugar_class import predict_sugar_class, train_sugar_class
from shelfspark.models.title_match import (
    predict_title_match,
    train_title_match,
    with_word_differences,
)
from shelfspark.models.token_classifier import TokenClassifier
from shelfspark.operators.competition import ITEM_KEY
from shelfspark.plans import learning, pricing
from shelfspark.plans.common_sql import (
    COMPARABLE_OBSERVATIONS,
    OBSERVATIONS,
    CURRENT_SNAPSHOT,
    daily_prices_sql,
    newest,
)
from shelfspark.plans.pricing_sql import CROSS_RETAILER_COMPARISON
from shelfspark.plans.reports_sql import SUGAR_TAX_SPREAD
from shelfspark.sources.schemas import FORMAT_KEY, PRODUCT_KEY
from shelfspark.sources.tables import read_table
from tests.brute_force import group_by, assign_price_tiers
from tests.building import day, make_input_df, make_observation, read_rows
from tests.comparing import (
    assert_rows_equal,
    collect_records,
    fetch_sql_records,
    collect_tuples,
)


def test_hedonic_factors_match_direct_ridge_fit(spark, rough_dir):
    valid_filter = "market IS NOT NULL AND unit_price > 0 AND total_litres > 0"
    snapshot_rows = fetch_sql_records(
        f"SELECT * FROM ({CURRENT_SNAPSHOT}) WHERE {valid_filter}", rough_dir
    )
    expected = []
    for (market,), rows in group_by(snapshot_rows, "market").items():
        design_matrix = [
            [1, math.log(row["total_litres"])]
            + [row["sugar_class"] == name for name in ("full", "diet")]
            + [row["container"] == name for name in ("Can", "Glass")]
            + [(row["pack_count"] or 0) > 1, bool(row["is_flavoured"])]
            for row in rows
        ]
        target = [math.log(row["unit_price"]) for row in rows] + [0] * 7
        weights = np.linalg.lstsq(np.vstack([design_matrix, np.eye(8)[1:]]), target)[0]
        expected += [
            {
                "market": market,
                "term": term,
                "factor": math.exp(weight),
                "products": len(rows),
            }
            for term, weight in zip(regression.HEDONIC_TERMS, weights)
        ]
    assert_rows_equal(learning.hedonic_prices(spark, rough_dir), expected)


def test_zero_variance_term_has_factor_one(spark):
    history_df = make_input_df(
        spark, "price_history", [make_observation(price=3.0, total_litres=2.0)]
    )
    factors = dict(
        collect_tuples(regression.hedonic_prices(history_df), "term", "factor")
    )
    assert factors == pytest.approx(
        dict.fromkeys(regression.HEDONIC_TERMS, 1) | {"intercept": 3}
    )


@pytest.mark.parametrize("direct_shops", [regression.MAX_DIRECT_SOLVE_RETAILERS, 0])
def test_price_levels_match_item_fixed_effects_fit(spark, medium_dir, direct_shops):
    offers = fetch_sql_records(CROSS_RETAILER_COMPARISON, medium_dir)
    retailers = group_by(offers, "currency", "retailer")
    items = group_by(offers, "currency", *ITEM_KEY)
    group_members = [
        set(map(id, rows)) for rows in [*retailers.values(), *items.values()]
    ]
    design_matrix = [
        [id(offer) in member_ids for member_ids in group_members] for offer in offers
    ]
    target = [math.log(offer["unit_price"]) for offer in offers] + [0] * len(retailers)
    effects = np.linalg.lstsq(
        np.vstack([design_matrix, np.eye(len(retailers), len(group_members))]), target
    )[0]
    expected = [
        rows[0] | {"items_compared": len(rows), "price_level": 100 * math.exp(effect)}
        for rows, effect in zip(retailers.values(), effects)
    ]
    comparison_df = pricing.cross_retailer_comparison(spark, medium_dir)
    assert_rows_equal(
        regression.retailer_price_levels(comparison_df, direct_shops), expected
    )


@pytest.mark.parametrize("tables", ["rough_dir", "medium_dir"])
def test_price_tiers_match_reference_k_medians(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    snapshot_rows = fetch_sql_records(
        f"SELECT * FROM ({CURRENT_SNAPSHOT}) WHERE unit_price > 0", data_dir
    )
    for rows in group_by(snapshot_rows, "currency", *FORMAT_KEY).values():
        tiers = assign_price_tiers([round(row["unit_price"] * 100) for row in rows])
        for row in rows:
            tier, centre, size = tiers[round(row["unit_price"] * 100)]
            row |= {"tier": tier, "tier_price": centre / 100, "tier_products": size}
    assert_rows_equal(learning.price_tiers(spark, data_dir), snapshot_rows)


def test_price_tiers_handle_ties_and_duplicate_centres(spark):
    rng = np.random.default_rng(3)
    prices_by_pack = {
        str(n): rng.integers(1, 9, n % 12 + 1).tolist() for n in range(200)
    }
    rows = [
        make_observation(f"{pack}-{n}", price=cents / 100, pack=pack)
        for pack, prices in prices_by_pack.items()
        for n, cents in enumerate(prices)
    ]
    actual = collect_records(
        distributions.price_tiers(make_input_df(spark, "price_history", rows))
    )
    assert len(actual) == len(rows)
    for row in actual:
        expected = assign_price_tiers(prices_by_pack[row["pack"]])[
            round(row["unit_price"] * 100)
        ]
        assert (
            row["tier"],
            round(row["tier_price"] * 100),
            row["tier_products"],
        ) == expected


def test_spread_intervals_match_reference_bootstrap(spark, medium_dir):
    rows_by_format = group_by(
        fetch_sql_records(newest(COMPARABLE_OBSERVATIONS), medium_dir), *FORMAT_KEY
    )
    spreads = group_by(fetch_sql_records(SUGAR_TAX_SPREAD, medium_dir), *FORMAT_KEY)
    intervals_df = learning.spread_intervals(spark, medium_dir)
    actual = group_by(collect_records(intervals_df), *FORMAT_KEY)
    rng = np.random.default_rng(1)
    for key, rows in rows_by_format.items():
        full_prices, zero_prices = (
            [row["unit_price"] for row in rows if row["sugar_class"] == sugar_class]
            for sugar_class in ("full", "zero")
        )
        assert (key in actual) == (min(len(full_prices), len(zero_prices)) > 1)
        for row in actual.get(key, []):
            means = [
                rng.choice(prices, (20_000, len(prices))).mean(1)
                for prices in (full_prices, zero_prices)
            ]
            bounds = np.quantile(means[0] - means[1], [0.005, 0.05, 0.95, 0.995])
            assert bounds[0] - 1e-9 <= row["spread_low"] <= bounds[1] + 1e-9
            assert bounds[2] - 1e-9 <= row["spread_high"] <= bounds[3] + 1e-9
            assert (row["full_products"], row["zero_products"]) == (
                len(full_prices),
                len(zero_prices),
            )
            assert row["spread_per_litre"] == spreads[key][0]["spread_per_litre"]
    assert actual == group_by(
        collect_records(learning.spread_intervals(spark, medium_dir)), *FORMAT_KEY
    )


def test_approx_product_counts_are_within_tolerance(spark, medium_dir):
    observations_sql = f"SELECT market, date, retailer || '/' || product_id AS id FROM ({OBSERVATIONS})"
    daily_rows = group_by(
        fetch_sql_records(observations_sql, medium_dir), "market", "date"
    )
    product_ids = {key: {row["id"] for row in rows} for key, rows in daily_rows.items()}
    actual = collect_records(pricing.approx_product_counts(spark, medium_dir))
    assert len(actual) == len(daily_rows)
    for row in actual:
        window_ids = [
            product_ids.get((row["market"], row["date"] - timedelta(n)), ())
            for n in range(28)
        ]
        assert row["observations"] == len(daily_rows[row["market"], row["date"]])
        assert row["products_day"] == pytest.approx(len(window_ids[0]), rel=0.03, abs=1)
        assert row["products_28d"] == pytest.approx(
            len(set().union(*window_ids)), rel=0.03, abs=1
        )


def test_approx_quantiles_are_within_rank_error(spark, rough_dir):
    keys = ["week", "currency", "sugar_class", "container"]
    prices_sql = f"SELECT {', '.join(keys)}, unit_price FROM ({OBSERVATIONS}) WHERE unit_price >= 0"
    groups = group_by(fetch_sql_records(prices_sql, rough_dir), *keys)
    actual = collect_records(pricing.approx_price_quantiles(spark, rough_dir))
    assert len(actual) == len(groups)
    for row in actual:
        prices = np.array(
            [r["unit_price"] for r in groups[tuple(row[key] for key in keys)]]
        )
        assert row["observations"] == len(prices)
        for quantile, estimate in (
            (0.1, row["p10"]),
            (0.5, row["p50"]),
            (0.9, row["p90"]),
        ):
            assert estimate in prices
            assert (
                (prices < estimate).mean() - 0.01
                <= quantile
                <= (prices <= estimate).mean() + 0.01
            )


def test_price_forecasts_cover_current_products_and_match_naive_baseline(
    spark, medium_dir
):
    prices = fetch_sql_records(daily_prices_sql(), medium_dir)
    cutoff = max(row["date"] for row in prices) - timedelta(7)
    expected = []
    for rows in group_by(prices, *PRODUCT_KEY).values():
        series = {(row["date"] - cutoff).days: row["base_price"] for row in rows}
        if recent_prices := [series[n] for n in range(-6, 1) if n in series]:
            expected += [
                rows[0]
                | {"date": cutoff + timedelta(n), "last_price": recent_prices[-1]}
                | {"actual_price": series.get(n)}
                for n in range(1, 8)
            ]
    forecast_df = learning.forecast_prices(spark, medium_dir)
    assert_rows_equal(forecast_df.drop("forecast_price"), expected)

    eval_rows = collect_records(forecast_df.where("actual_price IS NOT NULL"))
    model_log_rmse, naive_log_rmse = (
        math.sqrt(
            fmean(math.log(row[column] / row["actual_price"]) ** 2 for row in eval_rows)
        )
        for column in ("forecast_price", "last_price")
    )
    assert model_log_rmse <= 1.01 * naive_log_rmse


def test_price_forecast_ignores_outliers_and_future_data(spark):
    rows = [make_observation("1", n, 2.0) for n in range(1, 10)] + [
        make_observation("1", 10, 200.0)
    ]
    rows += [
        make_observation("1", 17, 9.0),
        make_observation("2", 1),
        make_observation("3", 17),
    ]
    forecast_df = forecasts.forecast_prices(make_input_df(spark, "price_history", rows))
    assert sorted(
        collect_tuples(
            forecast_df, "product_id", "date", "last_price", "forecast_price"
        )
    ) == [("1", day(n), 200.0, 2.0) for n in range(11, 18)]


def test_promotion_forecasts_outperform_constant_baseline(spark, medium_dir):
    states_sql = f"""SELECT retailer, product_id, week, count(nullif(clubcard_price_text, '')) > 0 AS on
                 FROM ({OBSERVATIONS}) GROUP BY ALL"""
    weekly_states = {
        tuple(row.values())[:3]: row["on"]
        for row in fetch_sql_records(states_sql, medium_dir)
    }
    target_week = max(week for _, _, week in weekly_states)
    expected = [
        {"retailer": retailer, "product_id": sku, "was_promoted": promoted}
        | {"is_promoted": weekly_states.get((retailer, sku, target_week))}
        for (retailer, sku, week), promoted in weekly_states.items()
        if week == target_week - timedelta(7)
    ]
    forecast_df = learning.forecast_promotions(spark, medium_dir)
    assert_rows_equal(forecast_df.drop("probability"), expected)

    eval_rows = collect_tuples(
        forecast_df.where("is_promoted IS NOT NULL"), "probability", "is_promoted"
    )
    base_rate = fmean(outcome for _, outcome in eval_rows)
    assert fmean((p - outcome) ** 2 for p, outcome in eval_rows) <= 0.8 * base_rate * (
        1 - base_rate
    )


def test_promotion_forecast_learns_periodicity_without_target_leakage(spark):
    def predict_probabilities(last_week_text: str | None) -> list[float]:
        promo_texts = ["Deal", None, "Deal", "", "Deal", None, last_week_text]
        rows = [
            make_observation(str(sku), 1 + 7 * week, clubcard_price_text=text)
            for sku in range(30)
            for week, text in enumerate(promo_texts)
        ]
        forecast_df = forecasts.forecast_promotions(
            make_input_df(spark, "price_history", rows)
        )
        return [row["probability"] for row in collect_records(forecast_df)]

    assert min(predict_probabilities("Deal")) > 0.9
    assert predict_probabilities("Deal") == predict_probabilities(None)


def test_sugar_model_meets_rule_baseline_and_predicts_after_reload(
    spark, medium_dir, tmp_path
):
    path = str(tmp_path / "model")
    predictions = {
        r["label_id"]: r
        for r in collect_records(learning.learn_sugar_class(spark, medium_dir, path))
    }
    labels = [
        row | predictions[row["label_id"]]
        for row in read_rows(medium_dir, "title_labels")
    ]
    holdout = [row for row in labels if row["is_holdout"] and row["checked_class"]]
    model_accuracy, rule_accuracy = (
        fmean(row[column] == row["checked_class"] for row in holdout)
        for column in ("predicted_class", "rule_class")
    )
    assert model_accuracy >= max(0.94, rule_accuracy)

    titles = [
        ("FIZZO SUGAR-FREE CAN",),
        ("fizzo sugar-free can",),
        ("Fizzo Lite",),
        ("",),
    ]
    titles = spark.createDataFrame(titles, "title string")
    predicted_df = predict_sugar_class(TokenClassifier.load(path), titles)
    assert collect_tuples(predicted_df, "predicted_class") == [
        ("zero",),
        ("zero",),
        ("diet",),
        ("full",),
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_sugar_model_learns_rare_tokens_regardless_of_training_set_size(
    spark, tables, request
):
    class_by_token = {"Nullo": "zero", "Leggera": "diet", "Zerotto": "full"}
    rare_labels = [
        {
            "title": f"Fizzo Cola {token} Can {size} Pack (330 ml)",
            "checked_class": sugar_class,
        }
        for token, sugar_class in class_by_token.items()
        for size in range(25)
    ]
    base_labels_df = read_table(spark, request.getfixturevalue(tables), "title_labels")
    model = train_sugar_class(
        base_labels_df.unionByName(make_input_df(spark, "title_labels", rare_labels))
    )
    titles_df = make_input_df(
        spark,
        "title_labels",
        [{"title": f"Pop Tonic {t} Bottle"} for t in class_by_token],
    )
    predicted = collect_tuples(predict_sugar_class(model, titles_df), "predicted_class")
    assert predicted == [(sugar_class,) for sugar_class in class_by_token.values()]


@pytest.mark.parametrize(
    "checked", [[], [None], ["diet"], ["full", "full"], ["full", "diet"]]
)
def test_sugar_model_handles_few_or_no_labels(spark, checked):
    labels_df = make_input_df(
        spark, "title_labels", [{"title": "Fizzo", "checked_class": c} for c in checked]
    )
    titles_df = make_input_df(spark, "title_labels", [{"title": "Fizzo Zero"}])
    model = train_sugar_class(labels_df)
    [(predicted,)] = collect_tuples(
        predict_sugar_class(model, titles_df), "predicted_class"
    )
    assert predicted in (set(checked) - {None} or {"zero"})


def _precision_and_recall(
    predictions_and_labels: list[tuple[bool, bool]],
) -> tuple[float, float]:
    counts = Counter(predictions_and_labels)
    tp = counts[True, True]
    return tp / (tp + counts[True, False]), tp / (tp + counts[False, True])


def test_match_model_is_accurate_and_symmetric(spark, medium_dir, tmp_path):
    path = str(tmp_path / "model")
    scored_df = learning.learn_title_match(spark, medium_dir, path)
    pairs_df = read_table(spark, medium_dir, "match_labels")
    holdout_df = scored_df.join(pairs_df, "pair_id").where("is_holdout")
    assert (
        min(
            _precision_and_recall(
                collect_tuples(holdout_df, "predicted_same", "same_item")
            )
        )
        >= 0.9
    )

    swapped_df = pairs_df.selectExpr(
        "pair_id", "upper(title_b) AS title_a", "lower(title_a) AS title_b"
    )
    rescored_df = predict_title_match(TokenClassifier.load(path), swapped_df)
    assert_rows_equal(
        rescored_df.select("pair_id", "match_score"), collect_records(scored_df)
    )


def test_word_differences_ignore_typos_at_end_of_long_titles(spark):
    filler_words = [
        "".join(2 * c for c in letters)
        for letters in product(ascii_lowercase, repeat=3)
    ]
    pair = {
        "title_a": " ".join(f"{word}é" for word in filler_words)
        + " Chrery Bottle no 7",
        "title_b": " ".join(f"{word}è" for word in filler_words) + " Cherry Botle no 8",
    }
    differences_df = with_word_differences(make_input_df(spark, "match_labels", [pair]))
    assert collect_tuples(differences_df, "only_a", "only_b") == [(["7"], ["8"])]


@pytest.mark.parametrize("verdict, score", [(None, 0), (False, 0), (True, 1)])
def test_match_model_handles_single_label(spark, verdict, score):
    pairs_df = make_input_df(
        spark, "match_labels", [{"title_a": "", "title_b": "?", "same_item": verdict}]
    )
    assert collect_tuples(
        predict_title_match(train_title_match(pairs_df), pairs_df), "match_score"
    ) == [(score,)]


def test_article_ids_agree_with_holdout_labels(spark, medium_dir):
    pairs_df = read_table(spark, medium_dir, "match_labels")
    is_holdout = f"labelled_at >= '{learning.HOLDOUT_FROM}'"
    titles_df = pairs_df.selectExpr(
        "explode(array(title_a, title_b)) AS title"
    ).distinct()
    articles_df = assign_article_ids(titles_df, pairs_df.where(f"NOT {is_holdout}"))
    article_ids = dict(collect_tuples(articles_df, "title", "article_id"))
    holdout = collect_tuples(
        pairs_df.where(is_holdout), "title_a", "title_b", "same_item"
    )
    predictions_and_labels = [
        (article_ids[a] == article_ids[b], is_match) for a, b, is_match in holdout
    ]
    precision, recall = _precision_and_recall(predictions_and_labels)
    assert precision >= 0.95 and recall >= 0.85


def test_master_catalog_normalizes_units_typos_and_learned_synonyms(spark):
    matching_titles = [
        "Fizzo Cherry Can 6 Pack (330 ml)",
        "Fizzo Cherry Can 6 Pack (330 ml)",
        "FIZZO CHERRY CAN (6 x 33 cl)",
        "Fizzo Classic Cherry 0,33 L Can 6-Pack",
        "Fizzo Cherry Tin 6pack 330ml",
        "Fizzo Chrery Can 6 Pack (330 ml)",
    ]
    unmatched_titles = [
        "Fizzo Cherry Can 8 Pack (330 ml)",
        "Fizzo Can 6 Pack (330 ml)",
        None,
        None,
        "",
        "",
    ]
    rows = [
        make_observation(str(n), title=title)
        for n, title in enumerate(matching_titles + unmatched_titles)
    ]
    rows += [
        make_observation("0", 2, title=None),
        make_observation("9", 3, title="x", status="HTTP_403"),
    ]
    labelled_pairs = [
        ("Pop Classic Can", "Pop Can", True),
        ("Pop Tin", "Pop Can", True),
    ] * 2
    labelled_pairs += [("Pop Cherry Can", "Pop Can", False)] * 2
    labels = [
        dict(zip(("title_a", "title_b", "same_item"), pair)) for pair in labelled_pairs
    ]
    history_df = make_input_df(spark, "price_history", rows)
    catalog_df = build_master_catalog(
        history_df, make_input_df(spark, "match_labels", labels)
    )
    articles = sorted(
        group_by(collect_records(catalog_df), "article_id").values(), key=len
    )
    assert list(map(len, articles)) == [1] * len(unmatched_titles) + [
        len(matching_titles)
    ]
    for row in articles[-1]:
        assert (row["canonical_title"], row["size_ml"], row["unit_count"]) == (
            matching_titles[0],
            330,
            6,
        )
        assert (row["article_products"], row["article_retailers"]) == (
            len(matching_titles),
            1,
        )


def resolve_article_ids(
    spark, titles: list[str], checked=(), brand: str = "Fizzo"
) -> list[str]:
    rows = [
        make_observation(f"{n:04}", title=title, brand=brand)
        for n, title in enumerate(titles)
    ]
    labels = [dict(zip(("title_a", "title_b", "same_item"), pair)) for pair in checked]
    history_df = make_input_df(spark, "price_history", rows)
    catalog_df = build_master_catalog(
        history_df, make_input_df(spark, "match_labels", labels)
    )
    return [
        article_id
        for _, article_id in sorted(
            collect_tuples(catalog_df, "product_id", "article_id")
        )
    ]


def test_typos_are_corrected_regardless_of_frequency_and_word_length(spark):
    long_word = (ascii_lowercase * 2)[:41]
    huge_word = ascii_lowercase[::-1] * 300
    typos = [
        ("Lemonade", "Lemonadde", 2),
        ("Ginger", "Gigner", 3),
        ("Tonic", "Tonik", 50),
    ]
    typos += [(long_word, long_word[:20] + long_word[21:], 2)]
    clean_titles = [
        f"Fizzo {word} Can ({size} ml)"
        for word, _, _ in typos
        for size in range(1, 601)
    ]
    clean_titles += [f"Fizzo {huge_word} Can ({size} ml)" for size in range(1, 6)]
    corrections = {
        f"Fizzo {typo} Can ({size} ml)": f"Fizzo {word} Can ({size} ml)"
        for word, typo, title_count in [*typos, (huge_word, huge_word[1:], 1)]
        for size in range(1, title_count + 1)
    }
    article_ids = dict(
        zip(
            [*clean_titles, *corrections],
            resolve_article_ids(spark, [*clean_titles, *corrections]),
        )
    )
    assert all(
        article_ids[misspelled] == article_ids[corrected]
        for misspelled, corrected in corrections.items()
    )
    assert len(set(article_ids.values())) == len(clean_titles)


@pytest.mark.parametrize(
    "evidence",
    [{"checked": [("Pop Lime Can", "Pop Lite Can", False)]}, {"brand": "Lime"}],
    ids=["checked", "brand"],
)
def test_spelling_correction_preserves_known_words(spark, evidence):
    titles = [
        "Fizzo Lime Can (1 ml)",
        *(f"Fizzo Lite Can ({size} ml)" for size in range(1, 50)),
    ]
    assert len(set(resolve_article_ids(spark, titles, **evidence))) == len(titles)


def test_flavours_are_discovered_regardless_of_position_and_length(spark):
    names = [
        "Fizzo Cola Cherry Can",
        "Fizzo Cola Can",
        "Fizzo Cola Mango",
        "Yuzu Fizzo Cola Can",
    ]
    names += ["Fizzo Cola Wild Blue Forest Berry Can"]
    rows = [
        make_observation(f"{name}{size}", title=f"{name} ({size} ml)")
        for name in names
        for size in (250, 330, 500)
    ]
    history_df = make_input_df(spark, "price_history", rows)
    actual_df = discover_title_keywords(
        history_df, make_input_df(spark, "title_labels")
    )
    flavours = ["mango", "wild blue forest berry", "yuzu"]
    assert sorted(collect_tuples(actual_df, "kind", "keyword")) == [
        ("flavour", name) for name in flavours
    ]


def test_keyword_discovery_has_few_false_positives_and_ignores_duplicate_labels(
    spark, large_dir
):
    history_df, labels_df = (
        read_table(spark, large_dir, n) for n in ("price_history", "title_labels")
    )
    suggestions = collect_records(discover_title_keywords(history_df, labels_df))
    expected = {
        ("sugar", word, "zero") for word in ("sugar free", "sokeriton", "sem açúcar")
    }
    expected |= {("sugar", "lite", "diet"), ("sugar", "low calorie", "diet")}
    expected |= {
        ("flavour", name, "flavoured") for name in ("peach delight", "sub zero mint")
    }
    actual = {
        (row["kind"], row["keyword"], row["suggestion"])
        for row in suggestions
        if row["kind"] in ("sugar", "flavour")
    }
    assert actual >= expected and len(actual - expected) <= 2
    assert any(row["kind"] == "misspelling" for row in suggestions)
    duplicated_df = labels_df.union(labels_df)
    assert_rows_equal(
        discover_title_keywords(history_df, duplicated_df.union(duplicated_df)),
        suggestions,
    )


def test_keyword_discovery_finds_keywords_missing_from_rules(spark, medium_dir):
    suggestions_df = learning.discover_title_keywords(spark, medium_dir)
    actual = set(collect_tuples(suggestions_df, "kind", "keyword", "suggestion"))
    assert actual >= {
        ("sugar", "sokeriton", "zero"),
        ("sugar", "sugar free", "zero"),
        ("sugar", "lite", "diet"),
        ("sugar", "low calorie", "diet"),
        ("size", "cl", "unit size"),
        ("size", "litre", "unit size"),
        ("size", "x", "unit count"),
    }
    flavours = " ".join(
        keyword for kind, keyword, _ in actual if kind == "flavour"
    ).split()
    assert {"peach", "mint"} <= set(flavours)
    known_keywords = {
        "zero",
        "diet",
        "light",
        "cherry",
        "vanilla",
        "ml",
        "l",
        "pack",
        "can",
        "bottle",
    }
    assert not known_keywords & {keyword for _, keyword, _ in actual}
