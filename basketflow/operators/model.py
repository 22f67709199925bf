"""The cart-to-purchase classifier: encoding, scaling, splitting, training, scoring and
evaluation, all as Spark jobs.

Fitted constants (category vocabulary, scaling statistics, category means) are small
tables bounded by the catalogue and two numbers per scaled input. The vocabulary becomes an
index that looks a category's position up, and feature vectors are sparse, so a cart costs the
same whether there are fifty categories or fifty thousand.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.operators.ordering import running_total_before

LEVELS = ["category_level1", "category_level2"]
SCALED = ["price", "user_activity_count", "category_popularity"]
THRESHOLD = 0.4


@dataclass(frozen=True)
class TreeParams:
    """Boosted-tree settings. Spark grows trees level by level, so ``max_depth=4``
    (at most 16 leaves) keeps every tree within the 31-leaf budget."""

    rounds: int = 500
    learning_rate: float = 0.05
    max_depth: int = 4
    row_fraction: float = 0.8
    column_fraction: float = 0.8
    seed: int = 42


# ---------------------------------------------------------------- encoding and scaling


def fit_vocabulary(carts: DataFrame) -> DataFrame:
    """Indicator columns for both category levels, each level's alphabetically first
    value dropped. Rows: level, value, column_name, position (level 1 first)."""
    pairs = F.array(*[F.struct(F.lit(lv).alias("level"), F.col(lv).alias("value")) for lv in LEVELS])
    values = (
        carts.select(F.explode(pairs).alias("_p"))
        .select("_p.level", "_p.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    ranked = values.withColumn(
        "_r", F.row_number().over(Window.partitionBy("level").orderBy("value"))
    ).filter(F.col("_r") > 1)
    level_order = F.when(F.col("level") == LEVELS[0], 0).otherwise(1)
    return ranked.select(
        "level",
        "value",
        F.concat(F.col("level"), F.lit("_"), F.col("value")).alias("column_name"),
        (F.row_number().over(Window.orderBy(level_order, "value")) - 1).cast("int").alias("position"),
    )


def fit_scaling(carts: DataFrame) -> DataFrame:
    """Mean and population standard deviation of each scaled input (non-NULL values)."""
    stats = carts.agg(
        *[F.avg(c).alias(f"{c}__mean") for c in SCALED],
        *[F.stddev_pop(c).alias(f"{c}__std") for c in SCALED],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"{c}__mean").cast("double").alias("mean"),
                F.col(f"{c}__std").cast("double").alias("std"),
            )
            for c in SCALED
        ]
    )
    return stats.select(F.inline(rows))


def scaled(c: str, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std; 0 when std is 0; NULL stays NULL."""
    x = F.col(c).cast("double")
    if mean is None or std is None:
        return F.lit(None).cast("double")
    if std == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)


@dataclass
class Encoding:
    """Constants that turn cart features into the model's vector."""

    vocabulary: list[tuple[str, str]]
    scaling: dict[str, tuple[float | None, float | None]]

    @classmethod
    def collect(cls, vocabulary: DataFrame, scaling: DataFrame) -> "Encoding":
        vocab = [(r.level, r.value) for r in vocabulary.orderBy("position").collect()]
        scale = {r.feature: (r.mean, r.std) for r in scaling.collect()}
        return cls(vocab, scale)

    def feature_names(self) -> list[str]:
        head = ["price", "event_weekday", "user_activity_count", "category_popularity",
                "hour", "is_weekend", "price_vs_category_avg"]
        return head + [f"{lv}_{v}" for lv, v in self.vocabulary]

    def numbers(self) -> dict[str, Column]:
        """The numeric inputs in feature order; no entry is NULL or NaN."""
        def filled(col: Column, default: float = 0.0) -> Column:
            return F.coalesce(F.nanvl(col.cast("double"), F.lit(None).cast("double")), F.lit(default))

        return {
            "_price": filled(scaled("price", *self.scaling["price"])),
            "_weekday": filled(F.col("event_weekday")),
            "_activity": filled(scaled("user_activity_count", *self.scaling["user_activity_count"])),
            "_popularity": filled(scaled("category_popularity", *self.scaling["category_popularity"])),
            "_hour": filled(F.col("hour")),
            "_weekend": filled(F.col("is_weekend")),
            "_ratio": filled(F.col("price_ratio"), 1.0),
        }

    def encode(self, carts: DataFrame) -> DataFrame:
        """Adds ``features``, the vector of numbers and category indicators in fixed order.

        A category that is missing or not in the vocabulary gets the index after the last one,
        which has no indicator.
        """
        numbers = self.numbers()
        out, parts = carts.withColumns(numbers), list(numbers)
        for level in LEVELS:
            values = [v for lv, v in self.vocabulary if lv == level]
            if values:
                at, flags = f"_{level}_at", f"_{level}_flags"
                out = StringIndexerModel.from_labels(values, inputCol=level, outputCol=at, handleInvalid="keep").transform(out)
                # The number of values is in the column's metadata, so fitting reads no rows.
                out = OneHotEncoder(inputCol=at, outputCol=flags).fit(out).transform(out)
                parts.append(flags)
        return VectorAssembler(inputCols=parts, outputCol="features").transform(out)


def assemble(cart_features: DataFrame, encoding: Encoding, keep: list[str]) -> DataFrame:
    """Keep ``keep`` and add the fixed-order feature vector of each row."""
    return encoding.encode(cart_features).select(*keep, "features")


# ---------------------------------------------------------------- split and weights


def stratified_split(
    carts: DataFrame, test_fraction: float = 0.2, seed: int = 42, keys: tuple[str, ...] = ("source_file", "line_no")
) -> DataFrame:
    """Adds ``split``: exactly round(test_fraction * n) carts of each label are 'test'.

    Carts are ranked within their label by a seeded hash of their key (ties by the key),
    using a range-partitioned running count, so no task holds a whole class and the
    choice depends only on the seed and the keys.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    ranked = running_total_before(
        carts.withColumn("_h", h), ["label", "_h", *keys], F.lit(1), "_before"
    )
    sizes = carts.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn(
        "_start",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("label").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).withColumn("_test", F.floor(F.col("_n") * F.lit(test_fraction) + F.lit(0.5)))
    return (
        ranked.join(F.broadcast(sizes), "label")
        .withColumn(
            "split",
            F.when(F.col("_before") - F.col("_start") < F.col("_test"), "test").otherwise("train"),
        )
        .drop("_h", "_before", "_n", "_start", "_test")
    )


def session_folds(
    carts: DataFrame, folds: int, seed: int = 42, keys: tuple[str, ...] = ("source_file", "line_no")
) -> DataFrame:
    """Adds ``fold``, 1 to ``folds``, the same for all carts of a session.

    Sessions are dealt in turn, largest first, separately per label. After every turn the first
    fold is ahead of the last by no more than one session is larger than another, so two folds
    differ by at most as many carts of a label as its largest session has. Sessions of equal
    size are dealt in the order of a seeded hash. A cart without a session counts as one.
    """
    alone = F.concat(F.lit("cart "), F.concat_ws(" ", *keys))
    named = carts.withColumn("_session", F.coalesce(F.concat(F.lit("session "), "user_session"), alone))
    sizes = named.groupBy("label", "_session").agg((-F.count(F.lit(1))).alias("_size")).withColumn("_h", F.xxhash64(F.lit(seed), "_session"))
    ranked = running_total_before(sizes, ["label", "_size", "_h", "_session"], F.lit(1), "_before")
    first = ranked.groupBy("label").agg(F.min("_before").alias("_first"))
    dealt = ranked.join(F.broadcast(first), "label").select(
        "label", "_session", ((F.col("_before") - F.col("_first")) % folds + 1).cast("int").alias("fold")
    )
    return named.join(dealt, ["label", "_session"]).drop("_session")


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights: total / (2 * rows of the class)."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        F.col("label").cast("int"), "rows", (total / (F.lit(2.0) * F.col("rows"))).alias("weight")
    )


# ---------------------------------------------------------------- training and scoring


@dataclass
class PurchaseModel:
    """A trained classifier with everything needed to score new carts."""

    trees: GBTClassificationModel
    encoding: Encoding
    category_means: DataFrame

    def save(self, path: str) -> None:
        self.trees.write().overwrite().save(f"{path}/trees")
        spark = self.category_means.sparkSession
        vocab = spark.createDataFrame(
            [(lv, v, f"{lv}_{v}", i) for i, (lv, v) in enumerate(self.encoding.vocabulary)],
            "level string, value string, column_name string, position int",
        )
        vocab.write.mode("overwrite").parquet(f"{path}/vocabulary")
        spark.createDataFrame(
            [(k, m, s) for k, (m, s) in self.encoding.scaling.items()],
            "feature string, mean double, std double",
        ).write.mode("overwrite").parquet(f"{path}/scaling")
        self.category_means.write.mode("overwrite").parquet(f"{path}/category_means")
        spark.createDataFrame(
            [(json.dumps(self.encoding.feature_names()),)], "feature_order string"
        ).write.mode("overwrite").parquet(f"{path}/feature_order")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PurchaseModel":
        """Load a saved model; any missing part is an error."""
        trees = GBTClassificationModel.load(f"{path}/trees")
        encoding = Encoding.collect(
            spark.read.parquet(f"{path}/vocabulary"), spark.read.parquet(f"{path}/scaling")
        )
        order = json.loads(spark.read.parquet(f"{path}/feature_order").first().feature_order)
        if order != encoding.feature_names():
            raise ValueError(f"saved feature order does not match the saved vocabulary at {path}")
        means = spark.read.parquet(f"{path}/category_means")
        return cls(trees, encoding, means)

    def score(self, features: DataFrame, keep: list[str], threshold: float = THRESHOLD) -> DataFrame:
        """``probability`` of a purchase and ``prediction`` = probability >= threshold."""
        out = self.trees.transform(assemble(features, self.encoding, keep))
        prob = vector_to_array("probability")[1]
        return out.select(
            *keep,
            prob.alias("probability"),
            (prob >= F.lit(threshold)).cast("int").alias("prediction"),
        )


def train_trees(train: DataFrame, params: TreeParams) -> GBTClassificationModel:
    """Fit boosted trees on ``features`` (vector), ``label`` and ``weight``."""
    data = train.select(
        "features",
        F.col("label").cast("double").alias("label"),
        F.col("weight").cast("double").alias("weight"),
    )
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=params.rounds,
        stepSize=params.learning_rate,
        maxDepth=params.max_depth,
        subsamplingRate=params.row_fraction,
        featureSubsetStrategy=str(params.column_fraction),
        seed=params.seed,
        checkpointInterval=10,
    )
    return gbt.fit(data)


# ---------------------------------------------------------------- evaluation


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    One aggregate pass gives the four confusion counts; the report is arithmetic on them.
    An undefined ratio is 0.
    """
    y = F.col("label")
    p = F.col("prediction")
    counts = scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a.cast("double") / b).otherwise(F.lit(0.0))

    def f1(pr: Column, rc: Column) -> Column:
        return F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    per_class = counts.select(
        "*",
        ratio(tn, tn + fn).alias("p0"),
        ratio(tn, tn + fp).alias("r0"),
        ratio(tp, tp + fp).alias("p1"),
        ratio(tp, tp + fn).alias("r1"),
        (tn + fp).alias("s0"),
        (tp + fn).alias("s1"),
        (tp + fp + fn + tn).alias("n"),
    ).select("*", f1(F.col("p0"), F.col("r0")).alias("f0"), f1(F.col("p1"), F.col("r1")).alias("f1"))

    def row(cls: str, pr: Column | None, rc: Column | None, f: Column, s: Column) -> Column:
        none = F.lit(None).cast("double")
        return F.struct(
            F.lit(cls).alias("class"),
            (pr if pr is not None else none).cast("double").alias("precision"),
            (rc if rc is not None else none).cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    c = F.col

    def weighted(a: Column, b: Column) -> Column:
        return ratio(a * c("s0") + b * c("s1"), c("n"))

    rows = F.array(
        row("0", c("p0"), c("r0"), c("f0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1"), c("s1")),
        row("accuracy", None, None, ratio(tp + tn, c("n")), c("n")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, c("n")),
        row("weighted avg", weighted(c("p0"), c("p1")), weighted(c("r0"), c("r1")),
            weighted(c("f0"), c("f1")), c("n")),
    )
    return per_class.select(F.inline(rows))


def roc_auc(scored: DataFrame, score: str = "probability") -> DataFrame:
    """Exact area under the ROC curve; equal scores count one half; NULL if a class is
    empty. Scores are aggregated to one row per distinct value, then a range-partitioned
    running total counts the negatives below each score."""
    per_score = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg")
    )
    with_below = running_total_before(per_score, ["_s"], "_neg", "_neg_below")
    return with_below.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_num"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    ).select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p") * F.col("_n")))
        .cast("double")
        .alias("auc")
    )
