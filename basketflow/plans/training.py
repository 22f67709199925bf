"""Training, evaluating and applying the cart-to-purchase model."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import asdict

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions import clean_price
from basketflow.operators import features as feat
from basketflow.operators import model as mdl
from basketflow.operators.reports import carts
from basketflow.session import input_key, reliable_checkpoint, use_utc, work_root
from basketflow.sources.files import add_note, made_once, newest_note
from basketflow.sources.messages import message_events
from basketflow.sources.tables import shop_events, wire_messages

KEYS = ["source_file", "line_no"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return shop_events(spark, data_dir)


def _all_cart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.cart_features(_events(spark, data_dir))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category indicator columns of the model, fitted on all carts."""
    return mdl.fit_vocabulary(_all_cart_features(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of the three scaled inputs."""
    return mdl.fit_scaling(_all_cart_features(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature vector and label for every cart."""
    rows = reliable_checkpoint(_all_cart_features(spark, data_dir))
    enc = mdl.Encoding.collect(mdl.fit_vocabulary(rows), mdl.fit_scaling(rows))
    return mdl.assemble(rows, enc, keep=KEYS + ["label"]).select(*KEYS, vector_to_array("features").alias("features"), "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 80/20 train and hold-out split of carts, per label."""
    labelled = feat.cart_labels(_events(spark, data_dir)).select(*KEYS, "label")
    return mdl.stratified_split(labelled).select(*KEYS, "label", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights over the training carts."""
    split = stratified_split(spark, data_dir)
    return mdl.class_weights(split.filter(F.col("split") == "train"))


def _stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed arithmetic score per labelled cart, 100 / (100 + price): cheaper carts
    score higher. It lets the metrics be checked without a trained model."""
    events = _events(spark, data_dir)
    labelled = feat.with_labels(carts(events), events)
    price = clean_price("price")
    return labelled.filter(price.isNotNull()).select(
        "label",
        F.try_divide(F.lit(100.0), F.lit(100.0) + price).alias("probability"),
    ).withColumn("prediction", (F.col("probability") >= mdl.THRESHOLD).cast("int"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of a fixed price-based score."""
    return mdl.classification_report(_stand_in_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of a fixed price-based score against the cart labels."""
    return mdl.roc_auc(_stand_in_scores(spark, data_dir))


# ---------------------------------------------------------------- training


def models_folder(spark: SparkSession, data_dir: str, params: mdl.TreeParams) -> str:
    """Where the models for one table folder are kept, for training with ``params``."""
    digest = input_key(spark, data_dir, ["shop_events"], str(sorted(asdict(params).items())))
    return f"{work_root(spark)}/basketflow/models/purchase-{digest}"


def save_model(model: mdl.PurchaseModel, models: str) -> str:
    """Saves a model as a new version next to the earlier ones; returns its path."""
    path = f"{models}/versions/{uuid.uuid4().hex}"
    model.save(path)
    return path


def deploy(spark: SparkSession, models: str, path: str) -> None:
    """From now on scoring uses the saved model at ``path``.

    The switch is a note that appears whole, after everything that can fail.
    """
    add_note(spark, f"{models}/deployed", path)


def deployed_model(spark: SparkSession, models: str) -> mdl.PurchaseModel | None:
    """The model that scoring uses, if one was deployed."""
    path = newest_note(spark, f"{models}/deployed")
    return mdl.PurchaseModel.load(spark, path) if path else None


def labelled_split(events: DataFrame) -> DataFrame:
    """Cart feature rows (without price ratio) with their train/test split.

    The features are written to the checkpoint folder before the split ranks them, and the
    result once more: no step goes back to the events.
    """
    rows = reliable_checkpoint(feat.cart_feature_rows(events))
    split = mdl.stratified_split(rows.select(*KEYS, "label")).select(*KEYS, "split")
    return reliable_checkpoint(rows.join(split, KEYS))


def fit_model(train: DataFrame, params: mdl.TreeParams) -> mdl.PurchaseModel:
    """Fit category means, vocabulary, scaling and trees on labelled carts that have all
    features but the price ratio."""
    means = reliable_checkpoint(feat.category_means(train))
    train = feat.with_price_ratio(train, means)
    enc = mdl.Encoding.collect(mdl.fit_vocabulary(train), mdl.fit_scaling(train))
    weights = mdl.class_weights(train).select("label", "weight")
    vectors = mdl.assemble(train.join(F.broadcast(weights), "label"), enc, keep=["label", "weight"])
    return mdl.PurchaseModel(mdl.train_trees(vectors, params), enc, means)


def split_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table folder's labelled split (made once), so that training and scoring share it."""
    root = f"{work_root(spark)}/basketflow/carts/{input_key(spark, data_dir, ['shop_events'])}"
    make = lambda path: labelled_split(_events(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(made_once(spark, f"{root}/labelled_split", make))


def fit_purchase_model(events: DataFrame, params: mdl.TreeParams) -> tuple[mdl.PurchaseModel, DataFrame]:
    """Fit the model on the training carts; returns it and the held-out carts with all features."""
    return fit_on_split(labelled_split(events), params)


def fit_on_split(rows: DataFrame, params: mdl.TreeParams) -> tuple[mdl.PurchaseModel, DataFrame]:
    """``fit_purchase_model`` for carts that are split already."""
    model = fit_model(rows.filter(F.col("split") == "train"), params)
    return model, feat.with_price_ratio(rows.filter(F.col("split") == "test"), model.category_means)


def report_rows(scored: DataFrame) -> DataFrame:
    """The hold-out report as (metric, class, value) rows, plus ROC AUC."""
    rep = mdl.classification_report(scored)
    metrics = ["precision", "recall", "f1", "support"]
    long = rep.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col("class").alias("class"),
                        F.col(m).cast("double").alias("value"),
                    )
                    for m in metrics
                ]
            )
        )
    ).filter(F.col("value").isNotNull())
    auc = mdl.roc_auc(scored).select(
        F.lit("roc_auc").alias("metric"), F.lit("all").alias("class"), F.col("auc").alias("value")
    )
    return long.unionByName(auc)


def train_and_save(
    spark: SparkSession, data_dir: str, params: mdl.TreeParams = mdl.TreeParams()
) -> tuple[mdl.PurchaseModel, DataFrame]:
    """Train from a table folder, save the model with its constants and the hold-out
    report, deploy it, and return both."""
    models = models_folder(spark, data_dir, params)
    use_utc(spark)
    model, test = fit_on_split(split_carts(spark, data_dir), params)
    path = save_model(model, models)
    report_rows(model.score(test, keep=KEYS + ["label"])).write.parquet(f"{path}/holdout_report")
    deploy(spark, models, path)
    return mdl.PurchaseModel.load(spark, path), spark.read.parquet(f"{path}/holdout_report")


def load_or_train(
    spark: SparkSession, data_dir: str, params: mdl.TreeParams = mdl.TreeParams()
) -> mdl.PurchaseModel:
    """The model deployed for this table folder, trained first if there is none."""
    model = deployed_model(spark, models_folder(spark, data_dir, params))
    return model or train_and_save(spark, data_dir, params)[0]


def train_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier from the export, save it, and return its hold-out report."""
    return train_and_save(spark, data_dir)[1]


def score_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and predicted class for every held-out cart, from the saved model."""
    use_utc(spark)
    model = load_or_train(spark, data_dir)
    rows = split_carts(spark, data_dir)
    test = feat.with_price_ratio(rows.filter(F.col("split") == "test"), model.category_means)
    return model.score(test, keep=KEYS + ["label"]).select(
        *KEYS, "label", "probability", "prediction"
    )


# ---------------------------------------------------------------- retraining

EVALUATE_FROM = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)


def labelled_topic_carts(events: DataFrame) -> DataFrame:
    """Dated carts of a message topic with their label and all features but the price ratio."""
    return feat.with_labels(feat.topic_cart_inputs(events), events).filter("event_time IS NOT NULL")


def compare_models(models: dict[str, mdl.PurchaseModel | None], carts: DataFrame) -> list[tuple]:
    """Per model: its name, the carts, how many were purchased, and its exact ROC AUC on them,
    None if there is no model or only one label."""
    counts = carts.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    rows = []
    for name, model in models.items():
        auc = None
        if model is not None:
            scored = model.score(feat.with_price_ratio(carts, model.category_means), keep=["label"])
            auc = mdl.roc_auc(scored).first()[0]
        rows.append((name, *counts, auc))
    return rows


def retrain(
    spark: SparkSession, events: DataFrame, models: str, current: mdl.PurchaseModel | None,
    evaluate_from: dt.datetime = EVALUATE_FROM, params: mdl.TreeParams = mdl.TreeParams(),
) -> DataFrame:
    """Train a candidate on the carts before ``evaluate_from`` and deploy it if it ranks the later
    ones better than the current model.

    The candidate is saved under ``models`` either way. The current model stays in use until the
    last step, so a run that fails changes nothing.
    """
    carts = reliable_checkpoint(labelled_topic_carts(events))
    old, new = carts.filter(F.col("event_time") < evaluate_from), carts.filter(F.col("event_time") >= evaluate_from)
    candidate = None if old.isEmpty() else fit_model(old, params)
    path = candidate and save_model(candidate, models)
    rows = compare_models({"current": current, "candidate": candidate}, new)
    current_auc, candidate_auc = (-1.0 if r[3] is None else r[3] for r in rows)
    better = candidate_auc > current_auc
    if better:
        deploy(spark, models, path)
    schema = "model string, eval_carts bigint, eval_purchased bigint, roc_auc double, deployed boolean"
    return spark.createDataFrame([(*r, better == (r[0] == "candidate")) for r in rows], schema)


def retrain_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the message topic's carts, and deploy the result if it does better on the newest."""
    use_utc(spark)
    params = mdl.TreeParams()
    current = load_or_train(spark, data_dir, params)
    events = reliable_checkpoint(message_events(wire_messages(spark, data_dir)))
    return retrain(spark, events, models_folder(spark, data_dir, params), current, params=params)
