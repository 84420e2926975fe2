import math
from statistics import fmean

import pytest
from clerkwork.ml.scoring import load_model, save_model
from clerkwork.plans.bots import jobs, queries, sql
from clerkwork.sources.tables import input_path, load
from tests.support import Tables, assert_rows_equal


def session(number, user_type="guest", platform="web", rate=1.0, is_bot=0):
    return f"s{number}", user_type, platform, 60, 1, 1, 0, rate, is_bot


@pytest.fixture(scope="module")
def labelled(sample):
    """Return the valid labelled sessions and their majority-class baseline accuracy."""
    rows = sample.records(sql.USABLE_TRAINING_SESSIONS_SQL)
    bot_fraction = fmean(row["is_bot"] for row in rows)
    return rows, max(bot_fraction, 1 - bot_fraction)


@pytest.fixture(scope="module")
def saved(spark, sample, tmp_path_factory):
    """Train a random forest on the sample and return the fit result and saved model path."""
    tmp_dir = tmp_path_factory.mktemp("bots")
    fit_result = jobs.fit_and_save(
        spark,
        input_path(sample.path, "session_stats"),
        f"{tmp_dir}/model",
        f"{tmp_dir}/quarantine",
    )
    return fit_result, f"{tmp_dir}/model"


@pytest.fixture(scope="module")
def made_up(tmp_path_factory):
    """Write synthetic data where every high-rate session is a bot, with invalid rows and duplicate new sessions."""
    valid_rows = [
        session(number, rate=20.0 * (number % 3 == 0), is_bot=int(number % 3 == 0))
        for number in range(150)
    ]
    invalid_rows = [
        session(200, "partner"),
        session(201, platform=None),
        session(202, rate=math.inf),
        session(203, rate=None),
    ]
    new_rows = [
        session(300, rate=25.0),
        *[session(301, rate=0.0)] * 3,
        session(302, "premium"),
        *invalid_rows,
    ]
    labelled_rows = [
        *valid_rows,
        *invalid_rows,
        session(204, is_bot=None),
        session(205, is_bot=2),
    ]
    data_dir = tmp_path_factory.mktemp("sessions")
    return Tables.write(
        data_dir,
        session_stats=labelled_rows,
        new_sessions=[row[:-1] for row in new_rows],
    ).path


def test_features_match_sql(spark, tables):
    tables.assert_matches(
        queries.session_features(spark, tables.path), sql.SESSION_FEATURES_SQL
    )


def test_random_forest_beats_majority_class_baseline(spark, sample, labelled):
    rows, baseline = labelled
    report = queries.bot_fit(spark, sample.path).first()
    assert (report.train_rows, report.baseline_accuracy) == (
        len(rows),
        pytest.approx(baseline),
    )
    assert baseline + 0.12 <= min(report.cv_accuracy, report.train_accuracy)
    assert max(report.cv_accuracy, report.train_accuracy) < 0.98


def test_save_overwrites_existing_model(spark, saved):
    save_model(saved[0].model, saved[1])
    assert len(load_model(saved[1]).stages) == 3


def test_model_trained_on_single_class_and_few_categories_can_score(spark, tmp_path):
    new_rows = [
        session(1)[:-1],
        session(2, "premium")[:-1],
        session(3, platform="Web")[:-1],
        session(4, rate=float("inf"))[:-1],
    ]
    tables = Tables.write(
        tmp_path, session_stats=map(session, range(40)), new_sessions=new_rows
    )
    assert_rows_equal(queries.bot_predict(spark, tables.path), [("s1", 0.0)])
