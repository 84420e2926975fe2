import math
from pathlib import Path
from statistics import correlation, fmean

import pytest

from clerkwork.ml.scoring import load_model, score
from clerkwork.plans.credit import jobs, models, queries, sql
from clerkwork.schemas import CREDIT_APPLICATIONS
from tests.support import Tables, assert_rows_equal, make_df, write_parquet_file

TRAINING_ROWS = (
    "FROM credit_applications WHERE dataset = 'train' AND isfinite(credit_amount)"
)


def fetch_dataset_records(tables, statement, dataset):
    return tables.records(f"SELECT * FROM ({statement}) WHERE dataset = '{dataset}'")


def root_mean_square(errors):
    return math.sqrt(fmean(error**2 for error in errors))


def applicant(client_id, dataset="train", **changes):
    """Build a synthetic applicant record, labelled as repaid when the salary exceeds 25,000."""
    salary = 1000.0 * (client_id % 50)
    values = (
        client_id,
        30,
        "male",
        True,
        salary,
        0,
        0.0,
        0,
        0.0,
        3 * salary,
        int(salary > 25_000),
        dataset,
    )
    return dict(zip(CREDIT_APPLICATIONS.names, values, strict=True)) | changes


@pytest.fixture(scope="module")
def scoring_baseline(sample):
    train_rows, test_rows = (
        fetch_dataset_records(sample, sql.USABLE_FOR_SCORING_SQL, dataset)
        for dataset in ("train", "test")
    )
    majority_class = int(fmean(row["is_credit_closed"] for row in train_rows) > 0.5)
    return (
        len(train_rows),
        test_rows,
        fmean(row["is_credit_closed"] == majority_class for row in test_rows),
    )


@pytest.fixture(scope="module")
def amount_baseline(sample):
    train_rows, test_rows = (
        fetch_dataset_records(sample, sql.USABLE_FOR_AMOUNT_SQL, dataset)
        for dataset in ("train", "test")
    )
    mean_amount = fmean(row["credit_amount"] for row in train_rows)
    return (
        len(train_rows),
        test_rows,
        root_mean_square(row["credit_amount"] - mean_amount for row in test_rows),
    )


@pytest.fixture(scope="module")
def made_up(tmp_path_factory):
    """Write 400 training and 100 test applicants labelled by a salary threshold, plus invalid rows in both datasets."""
    rows = [
        applicant(
            client_id, "train" if client_id < 400 else "test", age=19 + client_id % 2
        )
        for client_id in range(500)
    ]
    invalid_overrides = [
        {"sex": "Male"},
        {"sex": ""},
        {"married": None},
        {"salary": math.nan},
        {"credit_amount": math.inf},
    ]
    invalid_overrides += [{"is_credit_closed": None}, {"is_credit_closed": 2}]
    for offset, dataset in [(1000, "train"), (2000, "test")]:
        rows += [
            applicant(offset + i, dataset, **override)
            for i, override in enumerate(invalid_overrides)
        ]
    rows.append(applicant(3000, "archive"))
    return Tables.write(
        tmp_path_factory.mktemp("credit"), credit_applications=rows
    ).path


def test_scoring_model_learns_salary_threshold_and_excludes_invalid_rows(
    spark, made_up
):
    report = queries.credit_scoring(spark, made_up).first()
    assert (report.train_rows, report.test_rows, report.baseline_accuracy) == (
        400,
        100,
        pytest.approx(0.52),
    )
    assert report.accuracy > 0.95
    segments_df = queries.credit_scoring_by_segment(spark, made_up)
    assert_rows_equal(
        segments_df.select("sex", "age_band", "applicants", "repaid"),
        [("male", 10, 50, 24), ("male", 20, 50, 24)],
    )


def test_invalid_rows_are_filtered_per_model(spark, made_up):
    best_trials_df = queries.credit_tuning_report(spark, made_up).where("chosen")
    assert_rows_equal(
        best_trials_df.select("model", "usable_rows"),
        [("scoring", 400), ("amount", 402)],
    )
    assert queries.credit_amount_predictions(spark, made_up).count() == 102


def test_constant_features_have_zero_importance(spark, made_up):
    used_features_df = queries.credit_feature_importance(spark, made_up).where(
        "importance > 0"
    )
    assert (
        {"salary"}
        <= {row.feature for row in used_features_df.collect()}
        <= {"salary", "credit_amount", "age"}
    )


def test_features_match_sql(spark, tables):
    tables.assert_matches(
        queries.credit_features(spark, tables.path), sql.CREDIT_FEATURES_SQL
    )


@pytest.mark.parametrize(
    "training_sexes, codes",
    [
        (["male", "male", "female"], {"male": 0, "female": 1}),
        (["male", "female"], {"female": 0, "male": 1}),
        (["male"], {"male": 0}),
    ],
)
def test_category_encoding_is_fitted_on_valid_training_rows_only(
    spark, folder, training_sexes, codes
):
    train_rows = [applicant(i, sex=sex) for i, sex in enumerate(training_sexes)]
    train_rows += [
        applicant(10, sex="female", salary=math.nan),
        applicant(11, sex="female", is_credit_closed=2),
        applicant(12, sex="Male"),
    ]
    test_rows = [
        applicant(20 + i, "test", sex=sex)
        for i, sex in enumerate(["female"] * 3 + ["male"])
    ]
    paths = [
        write_parquet_file(folder(dataset), rows, CREDIT_APPLICATIONS)
        for dataset, rows in [("train", train_rows), ("test", test_rows)]
    ]
    feature_rows = jobs.export_credit_features(
        spark, *paths, folder("features"), folder("quarantine")
    ).collect()
    sex_by_client_id = {
        row["client_id"]: row["sex"] for row in [*train_rows, *test_rows]
    }
    assert {
        sex_by_client_id[row.client_id]: row.features[1] for row in feature_rows
    } == codes
    unseen_category_rows = (
        []
        if "female" in codes
        else [(client_id, "unseen_sex") for client_id in (20, 21, 22)]
    )
    assert_rows_equal(
        spark.read.parquet(folder("quarantine")).select("client_id", "reason"),
        [
            (10, "bad_salary"),
            (11, "bad_is_credit_closed"),
            (12, "bad_sex"),
            *unseen_category_rows,
        ],
    )


def test_scoring_model_beats_majority_class_baseline_on_test_set(
    spark, sample, scoring_baseline
):
    train_count, test_rows, baseline = scoring_baseline
    report = queries.credit_scoring(spark, sample.path).first()
    assert (report.train_rows, report.test_rows) == (train_count, len(test_rows))
    assert report.baseline_accuracy == pytest.approx(baseline)
    assert (
        report.max_depth in models.SCORING_SPEC.depths
        and report.max_bins in models.SCORING_SPEC.bins
    )
    assert baseline + 0.10 <= report.accuracy < 0.90
    assert report.accuracy_rounded == round(report.accuracy, 2)


def test_amount_model_beats_mean_baseline_on_test_set(spark, sample, amount_baseline):
    train_count, test_rows, baseline = amount_baseline
    report = queries.credit_amount(spark, sample.path).first()
    assert (report.train_rows, report.test_rows) == (train_count, len(test_rows))
    assert report.baseline_rmse == pytest.approx(baseline)
    assert 0.30 < report.rmse / baseline < 0.75


def test_saved_model_is_named_by_accuracy_and_scores_all_valid_applicants(
    spark, sample, scoring_baseline, folder
):
    _, test_rows, baseline = scoring_baseline
    rows = jobs.predict_repayment(
        *queries.load_datasets(spark, sample.path),
        folder("models"),
        folder("out"),
        folder("aside"),
    ).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(row["client_id"], row["is_credit_closed"]) for row in test_rows],
    )
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in rows
    )
    accuracy = fmean(row.prediction == row.is_credit_closed for row in rows)
    assert accuracy >= baseline + 0.10
    assert [path.name for path in Path(folder("models")).iterdir()] == [
        f"scoring-{accuracy:.2f}"
    ]


def test_predicts_amounts_for_all_valid_applicants(spark, sample, amount_baseline):
    _, test_rows, baseline = amount_baseline
    rows = queries.credit_amount_predictions(spark, sample.path).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(row["client_id"], row["credit_amount"]) for row in test_rows],
    )
    assert (
        0.30
        < root_mean_square(row.prediction - row.credit_amount for row in rows)
        / baseline
        < 0.75
    )
    min_amount, max_amount = sample.rows(
        f"SELECT min(credit_amount), max(credit_amount) {TRAINING_ROWS}"
    )[0]
    assert all(min_amount <= row.prediction <= max_amount for row in rows)


def test_amount_job_trains_and_saves_model_without_repayment_column(spark, folder):
    applications_df = make_df(
        spark, map(applicant, range(200)), CREDIT_APPLICATIONS
    ).drop("is_credit_closed", "dataset")
    applications_df.write.parquet(folder("in"))
    report = jobs.train_amount_model(
        spark, folder("in"), folder("in"), folder("aside"), folder("model")
    ).first()
    errors = [
        row.prediction - row.credit_amount
        for row in score(load_model(folder("model")), applications_df).collect()
    ]
    assert report.rmse == pytest.approx(root_mean_square(errors))


def test_tuning_report_lists_all_trials_and_flags_best(
    spark, sample, scoring_baseline, amount_baseline
):
    rows = queries.credit_tuning_report(spark, sample.path).collect()
    for spec, valid_count, sign in [
        (models.SCORING_SPEC, scoring_baseline[0], -1),
        (models.AMOUNT_SPEC, amount_baseline[0], 1),
    ]:
        trials = [row for row in rows if row.model == spec.name]
        assert sorted(row[1:3] for row in trials) == [
            (depth, bins) for depth in spec.depths for bins in spec.bins
        ]
        assert [row for row in trials if row.chosen] == [
            min(trials, key=lambda row: (sign * row.metric, *row[1:3]))
        ]
        assert {row[3:5] for row in trials} == {(valid_count, trials[0].holdout_rows)}
        assert 0.16 < trials[0].holdout_rows / valid_count < 0.24
    best_metrics = {row.model: row.metric for row in rows if row.chosen}
    repayment_rate, amount_stddev = sample.rows(
        f"SELECT avg(is_credit_closed), stddev_pop(credit_amount) {TRAINING_ROWS}"
    )[0]
    assert (
        best_metrics[models.SCORING_SPEC.name] > max(repayment_rate, 1 - repayment_rate)
        and best_metrics[models.AMOUNT_SPEC.name] < amount_stddev
    )


def test_feature_importance_is_high_for_salary_and_low_for_sex(spark, sample):
    rows = queries.credit_feature_importance(spark, sample.path).collect()
    for spec, top_n in [(models.AMOUNT_SPEC, 1), (models.SCORING_SPEC, 3)]:
        importances = {
            row.feature: row.importance for row in rows if row.model == spec.name
        }
        assert tuple(importances) == spec.features
        assert sum(importances.values()) == pytest.approx(1)
        assert "salary" in sorted(importances, key=importances.get)[-top_n:]
        assert importances["sex"] < 0.05


def test_segment_metrics_reconcile_with_test_set(spark, sample, scoring_baseline):
    _, test_rows, baseline = scoring_baseline
    rows = queries.credit_scoring_by_segment(spark, sample.path).collect()
    for row in rows:
        labels = [
            record["is_credit_closed"]
            for record in test_rows
            if (record["sex"], record["age"] // 10 * 10) == row[:2]
        ]
        assert (row.applicants, row.repaid) == (len(labels), sum(labels))
        assert row.accuracy == pytest.approx(
            1 - (row.missed_defaults + row.false_alarms) / row.applicants
        )
    assert (
        sum(row.accuracy * row.applicants for row in rows) / len(test_rows)
        >= baseline + 0.10
    )


def test_offers_correlate_with_actual_amounts_and_repayment(spark, sample):
    applicants_by_id = {
        row["client_id"]: row
        for row in fetch_dataset_records(sample, sql.USABLE_APPLICANTS_SQL, "test")
    }
    offers = [
        (row, applicants_by_id[row.client_id])
        for row in queries.loan_offers(spark, sample.path).collect()
    ]
    assert len(offers) == len(applicants_by_id)
    amounts = [
        (offer.offered_amount, actual["credit_amount"])
        for offer, actual in offers
        if actual["credit_amount"] is not None
    ]
    assert correlation(*zip(*amounts)) > 0.65
    unpaid_mean_prob, repaid_mean_prob = (
        fmean(
            offer.repay_probability
            for offer, actual in offers
            if actual["is_credit_closed"] == label
        )
        for label in (0, 1)
    )
    assert repaid_mean_prob >= unpaid_mean_prob + 0.10


def test_saved_model_scores_unseen_sex_category(spark, tmp_path):
    rows = [
        *map(applicant, range(200)),
        applicant(540, "test", sex="female"),
        applicant(501, "test", sex="female"),
    ]
    predictions_df = queries.credit_scoring_predictions(
        spark, Tables.write(tmp_path, credit_applications=rows).path
    )
    assert_rows_equal(
        predictions_df.select("client_id", "prediction"), [(540, 1.0), (501, 0.0)]
    )


def test_offers_ignore_applicant_labels_and_ids(spark, tmp_path):
    same_feature_rows = [
        applicant(540, "test"),
        applicant(990, "test", credit_amount=None, is_credit_closed=None),
    ]
    tables = Tables.write(
        tmp_path, credit_applications=[*map(applicant, range(200)), *same_feature_rows]
    )
    first_offer, second_offer = queries.loan_offers(spark, tables.path).collect()
    assert first_offer[1:] == second_offer[1:]
