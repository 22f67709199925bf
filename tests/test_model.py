"""Model pieces: metrics, scaling, encoding, split, weights, training and reload."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.operators import model as mdl
from basketflow.plans import features, training
from basketflow.session import run_folder
from basketflow.sources.messages import message_events
from basketflow.sources.tables import wire_messages
from tests.conftest import data_dir

PAIRS = [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1), (1, 0.2), (0, 0.3)]


def _scored(spark, pairs):
    df = spark.createDataFrame(pairs, "label int, probability double")
    return df.withColumn("prediction", (F.col("probability") >= 0.4).cast("int"))


def test_report_on_fixed_scores(spark):
    rep = {r["class"]: r for r in mdl.classification_report(_scored(spark, PAIRS)).collect()}
    for c in ("0", "1"):
        assert rep[c].precision == pytest.approx(2 / 3)
        assert rep[c].recall == pytest.approx(2 / 3)
        assert rep[c].f1 == pytest.approx(2 / 3)
        assert rep[c].support == 3
    assert rep["accuracy"].f1 == pytest.approx(4 / 6) and rep["accuracy"].precision is None
    assert rep["macro avg"].support == 6


def test_auc_on_fixed_scores(spark):
    assert mdl.roc_auc(_scored(spark, PAIRS)).first().auc == pytest.approx(6.5 / 9)
    assert mdl.roc_auc(_scored(spark, [(1, 0.5), (1, 0.7)])).first().auc is None


def test_report_with_empty_class(spark):
    rep = {r["class"]: r for r in mdl.classification_report(_scored(spark, [(1, 0.9), (1, 0.1)])).collect()}
    assert rep["0"].precision == 0.0 and rep["0"].recall == 0.0 and rep["0"].support == 0


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_auc_matches_brute_force(spark, folder):
    scores = training._stand_in_scores(spark, data_dir(folder)).collect()
    want = _brute_auc([r.label for r in scores], [r.probability for r in scores])
    got = training.roc_auc(spark, data_dir(folder)).first().auc
    assert got == pytest.approx(want, rel=1e-12)


def test_report_matches_brute_force(spark):
    rows = training._stand_in_scores(spark, data_dir("odd")).collect()
    y = np.array([r.label for r in rows])
    p = np.array([r.prediction for r in rows])
    rep = {r["class"]: r for r in training.classification_report(spark, data_dir("odd")).collect()}
    for c in (0, 1):
        tp = int(((y == c) & (p == c)).sum())
        prec = tp / max(int((p == c).sum()), 1)
        rec = tp / max(int((y == c).sum()), 1)
        assert rep[str(c)].precision == pytest.approx(prec)
        assert rep[str(c)].recall == pytest.approx(rec)
    assert rep["accuracy"].f1 == pytest.approx(float((y == p).mean()))


def test_scaling_population_std(spark):
    df = spark.createDataFrame([(1.0, 5, 7), (2.0, 5, None), (3.0, 5, 9)],
                               "price double, user_activity_count long, category_popularity long")
    sc = {r.feature: r for r in mdl.fit_scaling(df).collect()}
    assert sc["price"].std == pytest.approx(math.sqrt(2 / 3))
    enc = mdl.Encoding([], {r.feature: (r.mean, r.std) for r in sc.values()})
    got = [r.v for r in df.select(mdl.scaled("price", *enc.scaling["price"]).alias("v")).collect()]
    assert got == pytest.approx([-1.2247, 0, 1.2247], abs=1e-4)
    zeros = [r.v for r in df.select(mdl.scaled("user_activity_count", *enc.scaling["user_activity_count"]).alias("v")).collect()]
    assert zeros == [0.0, 0.0, 0.0]


def test_vocabulary_drops_first_and_zero_for_unseen(spark):
    df = spark.createDataFrame([("a", "x"), ("b", None), ("c", "y"), ("", "y")],
                               "category_level1 string, category_level2 string")
    vocab = mdl.fit_vocabulary(df).orderBy("position").collect()
    assert [(r.level, r.value, r.position) for r in vocab] == [
        ("category_level1", "a", 0), ("category_level1", "b", 1), ("category_level1", "c", 2),
        ("category_level2", "y", 3),
    ]
    enc = mdl.Encoding([(r.level, r.value) for r in vocab], NO_SCALING)
    probe = _carts(spark, [("", None), ("z", "q"), ("b", "y"), (None, "x")])
    assert [_indicators(r) for r in enc.encode(probe).orderBy("line_no").collect()] == [[], [], [1, 3], []]


NO_SCALING = {c: (0.0, 1.0) for c in mdl.SCALED}


def _carts(spark, categories):
    """Made-up carts that differ only in their two category levels."""
    rows = [(i, a, b) for i, (a, b) in enumerate(categories)]
    return spark.createDataFrame(rows, "line_no long, category_level1 string, category_level2 string").select(
        "*", F.lit("f").alias("source_file"), *[F.lit(1.0).alias(c) for c in (*mdl.SCALED, "event_weekday", "hour", "is_weekend", "price_ratio")]
    )


def _indicators(row) -> list[int]:
    """Positions of the category indicators that are set."""
    values = row.features.toArray()[7:]
    assert set(values) <= {0.0, 1.0}
    return np.flatnonzero(values).tolist()


def test_fifty_thousand_categories(spark):
    names = [f"c{i:05d}" for i in range(50_001)]
    carts = _carts(spark, [(n, "same") for n in names])
    enc = mdl.Encoding.collect(mdl.fit_vocabulary(carts), mdl.fit_scaling(carts))
    vectors = enc.encode(carts)
    assert len(vectors._jdf.queryExecution().analyzed().toString()) < 200_000
    got = vectors.filter("line_no % 10000 < 2").orderBy("line_no").collect()
    assert all(r.features.size == 50_007 for r in got)
    assert [_indicators(r) for r in got] == [[r.line_no - 1] if r.line_no else [] for r in got]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_encoded_carts_equal_a_plain_encoding(spark, folder):
    """Vocabulary, scaling constants and vectors of the registered jobs, from the cart features."""
    path = data_dir(folder)
    carts = features.cart_features(spark, path).toPandas()
    vocabulary = [(lv, v) for lv in mdl.LEVELS for v in sorted(set(carts[lv].dropna()))[1:]]
    got = training.one_hot_categories(spark, path).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(lv, v, f"{lv}_{v}", i) for i, (lv, v) in enumerate(vocabulary)]
    scaling = {r.feature: (r.mean, r.std) for r in training.standardize_features(spark, path).collect()}
    assert scaling == {c: pytest.approx((carts[c].mean(), carts[c].std(ddof=0))) for c in mdl.SCALED}

    def number(value, name=None, default=0.0):
        if value is None or np.isnan(value):
            return default
        return (value - scaling[name][0]) / scaling[name][1] if name else float(value)

    want = {}
    for r in carts.itertuples():
        head = [number(r.price, "price"), number(r.event_weekday), number(r.user_activity_count, "user_activity_count"),
                number(r.category_popularity, "category_popularity"), number(r.hour), number(r.is_weekend), number(r.price_ratio, default=1.0)]
        want[r.source_file, r.line_no] = (r.label, head + [float(getattr(r, lv) == v) for lv, v in vocabulary])
    rows = training.assemble_features(spark, path).collect()
    assert len(rows) == len(want)
    for r in rows:
        label, vector = want[r.source_file, r.line_no]
        assert r.label == label and r.features == pytest.approx(vector, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_stay_in_one_fold(spark, folder):
    carts = features.cart_labels(spark, data_dir(folder))
    dealt = mdl.session_folds(carts, 3).toPandas()
    assert len(dealt) == carts.count()
    assert dealt.dropna(subset="user_session").groupby("user_session").fold.nunique().max() == 1
    for _, rows in dealt.groupby("label"):
        largest = max(1, rows.user_session.value_counts().max() if rows.user_session.notna().any() else 1)
        sizes = rows.fold.value_counts().reindex([1, 2, 3], fill_value=0)
        assert sizes.max() - sizes.min() <= largest
    again = mdl.session_folds(carts.repartition(5), 3).toPandas()
    keys = ["source_file", "line_no", "fold"]
    assert set(map(tuple, dealt[keys].to_numpy())) == set(map(tuple, again[keys].to_numpy()))


def test_split_sizes_and_repeatability(spark):
    path = data_dir("sf0.01")
    split = training.stratified_split(spark, path)
    counts = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    for label in (0, 1):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert counts.get((label, "test"), 0) == math.floor(0.2 * n + 0.5)
    again = mdl.stratified_split(split.select("source_file", "line_no", "label").repartition(3))
    assert split.exceptAll(again.select(*split.columns)).count() == 0


def test_class_weights_balanced(spark):
    w = {r.label: r for r in training.class_weights(spark, data_dir("sf0.01")).collect()}
    total = sum(r.rows for r in w.values())
    for r in w.values():
        assert r.weight == pytest.approx(total / (2 * r.rows))


def test_planted_signal_is_learned(spark):
    """2,000 one-cart sessions; a purchase exactly when the price is below 300."""
    rng = np.random.default_rng(7)
    prices = rng.uniform(1, 1000, 2000)
    rows = [(i, float(p), int(p < 300)) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "line_no long, price double, label int").select(
        F.lit("f").alias("source_file"), "line_no", "price", "label",
        F.lit(3).alias("event_weekday"), F.lit(12).alias("hour"), F.lit(0).alias("is_weekend"),
        F.lit(0).cast("bigint").alias("user_activity_count"),
        F.lit(0).cast("bigint").alias("category_popularity"), F.lit(1.0).alias("price_ratio"),
        F.lit("a").alias("category_level1"), F.lit(None).cast("string").alias("category_level2"),
    )
    split = mdl.stratified_split(df)
    train = split.filter("split = 'train'")
    enc = mdl.Encoding.collect(mdl.fit_vocabulary(train), mdl.fit_scaling(train))
    weights = mdl.class_weights(train).select("label", "weight")
    trees = mdl.train_trees(mdl.assemble(train.join(weights, "label"), enc, ["label", "weight"]),
                            mdl.TreeParams(rounds=20))
    model = mdl.PurchaseModel(trees, enc, spark.createDataFrame([], "category_code string, category_mean double"))
    scored = model.score(split.filter("split = 'test'"), ["source_file", "line_no", "label"])
    assert mdl.roc_auc(scored).first().auc > 0.95


def test_saved_model_scores_the_same(spark, tmp_path):
    path = data_dir("sf0.001")
    model, test = training.fit_purchase_model(training._events(spark, path), mdl.TreeParams(rounds=10))
    keep = ["source_file", "line_no", "label"]
    before = {(r.source_file, r.line_no): r.probability for r in model.score(test, keep).collect()}
    model.save(str(tmp_path / "m"))
    again = mdl.PurchaseModel.load(spark, str(tmp_path / "m"))
    after = {(r.source_file, r.line_no): r.probability for r in again.score(test, keep).collect()}
    assert before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) <= 1e-9 for k in before)
    assert all(0.0 <= v <= 1.0 for v in after.values())
    with pytest.raises(Exception):
        mdl.PurchaseModel.load(spark, str(tmp_path / "missing"))


def _quick(rounds=2):
    return mdl.TreeParams(rounds=rounds)


def test_training_saves_deploys_and_reports(spark):
    """The report equals one computed from the scores that the deployed model gives the held-out carts."""
    path = data_dir("sf0.001")
    _, report = training.train_and_save(spark, path, _quick())
    deployed = training.deployed_model(spark, training.models_folder(spark, path, _quick()))
    test = training.labelled_split(training._events(spark, path)).filter("split = 'test'")
    scored = deployed.score(training.feat.with_price_ratio(test, deployed.category_means), keep=["label"]).collect()
    got = {(r.metric, r["class"]): r.value for r in report.collect()}
    assert got["support", "1"] == sum(r.label for r in scored) > 0
    assert got["f1", "accuracy"] == pytest.approx(np.mean([r.label == r.prediction for r in scored]))
    assert got["roc_auc", "all"] == pytest.approx(_brute_auc([r.label for r in scored], [r.probability for r in scored]))


def test_held_out_carts_are_scored(spark, monkeypatch):
    path = data_dir("sf0.001")
    monkeypatch.setattr(training, "load_or_train", lambda s, p, load=training.load_or_train: load(s, p, _quick()))
    rows = training.score_carts(spark, path).collect()
    split = training.stratified_split(spark, path).filter("split = 'test'").collect()
    assert {(r.source_file, r.line_no, r.label) for r in rows} == {(r.source_file, r.line_no, r.label) for r in split}
    assert all(r.prediction == (r.probability >= 0.4) for r in rows) and len({r.probability for r in rows}) > 1


def test_the_split_reads_the_cart_features_back(spark, monkeypatch):
    """The rows that are ranked are written down first, so no step goes back to the events."""
    ranked, split = [], mdl.stratified_split
    monkeypatch.setattr(mdl, "stratified_split", lambda carts: ranked.append(carts) or split(carts))
    assert training.labelled_split(training._events(spark, data_dir("sf0.001"))).count() > 0
    assert [carts.inputFiles() for carts in ranked] == [[]]


def test_training_and_scoring_share_the_cart_features(spark, monkeypatch, tmp_path):
    """Scoring that has to train first computes the features once."""
    path, made, rows = str(tmp_path), [], training.feat.cart_feature_rows
    training._events(spark, data_dir("sf0.001")).write.parquet(f"{path}/shop_events.parquet")
    monkeypatch.setattr(training.feat, "cart_feature_rows", lambda events: made.append(events) or rows(events))
    monkeypatch.setattr(training, "load_or_train", lambda s, p, load=training.load_or_train: load(s, p, _quick()))
    assert training.score_carts(spark, path).count() > 0
    assert len(made) == 1


def test_retraining_deploys_the_better_model(spark, monkeypatch):
    path = data_dir("sf0.01")
    events = message_events(wire_messages(spark, path)).checkpoint()
    models = run_folder(spark, "test_retrain")
    # Trained on carts whose label is turned round, so it ranks worse than chance.
    carts = training.labelled_topic_carts(events)
    worse = training.fit_model(carts.withColumn("label", 1 - F.col("label")), _quick(5))
    training.deploy(spark, models, training.save_model(worse, models))

    def run(current):
        return {r.model: r for r in training.retrain(spark, events, models, current, params=_quick(5)).collect()}

    broken = lambda *args: (_ for _ in ()).throw(RuntimeError("made-up failure"))
    before = training.newest_note(spark, f"{models}/deployed")
    with monkeypatch.context() as m:
        m.setattr(training, "compare_models", broken)
        with pytest.raises(RuntimeError):
            run(worse)
    assert training.newest_note(spark, f"{models}/deployed") == before

    got = run(worse)
    new = carts.filter("event_time >= '2024-11-01'")
    for r in got.values():
        assert (r.eval_carts, r.eval_purchased) == (new.count(), new.filter("label = 1").count())
    assert got["candidate"].roc_auc > got["current"].roc_auc and got["candidate"].deployed and not got["current"].deployed
    better = training.deployed_model(spark, models)
    assert training.compare_models({"x": better}, new)[0][3] == pytest.approx(got["candidate"].roc_auc)

    again = run(better)
    assert again["current"].deployed and not again["candidate"].deployed


def test_retraining_without_newer_carts_keeps_the_current_model(spark):
    events = message_events(wire_messages(spark, data_dir("sf0.001"))).filter("event_time < '2024-11-01'")
    got = {r.model: r for r in training.retrain(spark, events, run_folder(spark, "test_retrain"), None, params=_quick(1)).collect()}
    assert [tuple(got[m])[1:] for m in ("current", "candidate")] == [(0, 0, None, True), (0, 0, None, False)]
