"""Model training, prediction and evaluation on DataFrames.

Fitting uses ``pyspark.ml`` estimators, whose training passes are distributed
aggregations; only fitted parameters (coefficients, centres, per-class
totals) reach the driver.  Evaluation metrics are plain aggregations over the
prediction table, so they scale with it and state exactly what they compute.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEATURES = "features"


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = FEATURES) -> DataFrame:
    """Pack numeric columns (cast to double) into one vector column; NULL fails the job."""
    cast = df.withColumns({f"_f_{c}": F.col(c).cast("double") for c in cols})
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in cols], outputCol=out, handleInvalid="error")
    return assembler.transform(cast).drop(*[f"_f_{c}" for c in cols])


# ------------------------------------------------------------------ splits


def hash_fraction(key: str | Column, seed: int) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the key value alone.

    Independent of partitioning, row order and process, unlike
    ``randomSplit``, whose result depends on how rows are partitioned.
    """
    k = F.col(key) if isinstance(key, str) else key
    buckets = 1 << 30
    return F.pmod(F.xxhash64(F.lit(seed), k), F.lit(buckets)) / F.lit(float(buckets))


def split_sides(df: DataFrame, key: str, weights: Sequence[float], seed: int, names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Add a ``side`` column assigning each row to one of ``names`` in proportion to ``weights``."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = hash_fraction(key, seed)
    bound = 0.0
    side: Column | None = None
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        side = F.when(u < bound, F.lit(name)) if side is None else side.when(u < bound, F.lit(name))
    side = F.lit(names[-1]) if side is None else side.otherwise(F.lit(names[-1]))
    return df.withColumn("side", side)


def train_test_split(df: DataFrame, key: str, weights: Sequence[float], seed: int) -> tuple[DataFrame, DataFrame]:
    """Reproducible split into (train, test) by a hash of ``seed`` and ``key``."""
    sided = split_sides(df, key, weights, seed)
    return (
        sided.where(F.col("side") == "train").drop("side"),
        sided.where(F.col("side") == "test").drop("side"),
    )


# --------------------------------------------------------- classification


def naive_bayes(
    train: DataFrame,
    test: DataFrame,
    label: str,
    features: Sequence[str],
    keep: Sequence[str] = (),
    smoothing: float = 1.0,
) -> DataFrame:
    """Multinomial naive Bayes on non-negative count features.

    Per class ``c`` with ``n_c`` training rows and feature totals ``t_cf``:
    ``score = log(n_c) + sum_f x_f * log((t_cf + a) / (sum_f t_cf + a * F))``.
    The prediction is the class with the highest score, ties to the smaller
    label.  Training is one grouped aggregation.  Its result, one entry per
    class, reaches the test rows as a subquery: nothing passes through the
    calling process, and the plan is the same for any number of classes.
    Without training rows predictions are NULL.
    """
    totals = [F.sum(F.col(f).cast("double")).alias(f"t{k}") for k, f in enumerate(features)]
    classes = train.groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n"), *totals)
    entry = F.struct("label", F.log("n").alias("prior"), F.array(*(F.coalesce(f"t{k}", F.lit(0.0)) for k in range(len(features)))).alias("t"))
    model = classes.agg(F.collect_list(entry).alias("classes")).select(
        F.transform(
            "classes",
            lambda c: F.struct(
                c["label"].alias("label"),
                c["prior"].alias("prior"),
                F.transform(
                    c["t"],
                    lambda t: F.log(
                        (t + smoothing) / (F.aggregate(c["t"], F.lit(smoothing * len(features)), lambda x, y: x + y))
                    ),
                ).alias("weights"),
            ),
        )
    )

    def score(c: Column) -> Column:
        total = c["prior"]
        for k, f in enumerate(features):
            total = total + F.col(f).cast("double") * c["weights"][k]
        return F.struct(total.alias("score"), (-c["label"].cast("double")).alias("smaller"), c["label"].alias("label"))

    best = F.array_max(F.transform("_classes", score))
    return test.withColumn("_classes", model.scalar()).select(
        *keep, F.col(label).alias("label"), best["label"].alias("prediction")
    )


def _label_positions(train: DataFrame, label: str):
    """Fitted mapping of the label's values to positions, most frequent first."""
    return StringIndexer(inputCol="_label_s", outputCol="_label_i").fit(train.select(F.col(label).cast("string").alias("_label_s")))


def _fit_predict(estimator, positions, train: DataFrame, test: DataFrame, label: str, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Fit ``estimator`` on label positions and map predictions back to label values."""
    train_x = positions.transform(assemble_features(train.withColumn("_label_s", F.col(label).cast("string")), features))
    fitted = estimator.setLabelCol("_label_i").setFeaturesCol(FEATURES).fit(train_x)
    back = IndexToString(inputCol="prediction", outputCol="_pred_s", labels=positions.labels)
    return back.transform(fitted.transform(assemble_features(test, features))).select(
        *keep, F.col(label).alias("label"), F.col("_pred_s").cast(train.schema[label].dataType).alias("prediction")
    )


def decision_tree(train: DataFrame, test: DataFrame, label: str, features: Sequence[str], keep: Sequence[str] = (),
                  max_depth: int = 5, max_bins: int = 32, seed: int = 7) -> DataFrame:
    """Gini decision tree of at most ``max_depth``; predictions are label values seen in training.

    ``keep`` names the columns that identify a row; they come back with its prediction.

    The depth is chosen on a fifth of the training rows, held out for it: the
    least whose weighted F1 there is within a standard error of the best.  On
    few rows or without a pattern that is depth 0, which always predicts the
    most common label.
    """
    positions = _label_positions(train, label)
    fold = hash_fraction(F.xxhash64(*(keep or [label, *features])), seed)

    def tree(depth: int) -> DecisionTreeClassifier:
        return DecisionTreeClassifier(maxDepth=depth, maxBins=max_bins, impurity="gini", seed=seed)

    folds = train.select(label, *features, (fold < 0.2).alias("_held")).persist()
    fitting, held = folds.where(~F.col("_held")), folds.where("_held")
    depth = 0
    if not fitting.isEmpty() and not held.isEmpty():

        def try_depth(d: int) -> DataFrame:
            return _fit_predict(tree(d), positions, fitting, held, label, features, []).withColumn("depth", F.lit(d))

        with ThreadPool(max_depth + 1) as pool:
            tried = pool.map(inheritable_thread_target(train.sparkSession)(try_depth), range(max_depth + 1))
        depth = least_good_depth(reduce(DataFrame.unionByName, tried))
    folds.unpersist()
    return _fit_predict(tree(depth), positions, train, test, label, features, keep)


def least_good_depth(tried: DataFrame) -> int:
    """The least ``depth`` whose weighted F1 is within a standard error of the best, from ``depth, label, prediction``."""
    hits = tried.groupBy("depth", "label", "prediction").count().withColumns({
        "support": F.sum("count").over(Window.partitionBy("depth", "label")),
        "predicted": F.sum("count").over(Window.partitionBy("depth", "prediction")),
    })
    f1 = F.when(F.col("label") == F.col("prediction"), 2 * F.col("count") * F.col("support") / (F.col("support") + F.col("predicted")))
    scores = hits.groupBy("depth").agg(F.coalesce(F.sum(f1), F.lit(0.0)).alias("f1"), F.sum("count").alias("n")).collect()
    score = {r["depth"]: r["f1"] / r["n"] for r in scores}
    best, n = max(score.values()), scores[0]["n"]
    # One row more or less always counts as chance.
    margin = max(math.sqrt(best * (1 - best) / n), 1 / n)
    return min(d for d, value in score.items() if value >= best - margin)


def random_forest(train: DataFrame, test: DataFrame, label: str, features: Sequence[str], keep: Sequence[str] = (),
                  num_trees: int = 20, max_depth: int = 5, max_bins: int = 32, seed: int = 7) -> DataFrame:
    """Bootstrapped random forest with majority vote; predictions are label values seen in training."""
    est = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, impurity="gini", bootstrap=True, seed=seed
    )
    return _fit_predict(est, _label_positions(train, label), train, test, label, features, keep)


def event_risk(rows: DataFrame, event: str, training: Column, features: Sequence[str],
               num_trees: int = 20, max_depth: int = 5, least_rows: int = 100, seed: int = 7) -> DataFrame:
    """Add ``risk``, the estimated probability that the boolean column ``event`` is true.

    A forest learns from the rows where ``training`` holds; each leaf gives its
    share of events.  Leaves hold at least ``least_rows`` rows, and one part in
    a hundred of each estimate comes from the share over all training rows, so
    no risk is exactly 0 or 1 while both outcomes occur.
    """
    ready = assemble_features(rows, features).withColumn("_event", F.col(event).cast("double"))
    train = ready.where(training)
    forest = RandomForestRegressor(
        featuresCol=FEATURES, labelCol="_event", predictionCol="_share", numTrees=num_trees, maxDepth=max_depth,
        minInstancesPerNode=least_rows, featureSubsetStrategy="all", seed=seed,
    )
    overall = train.agg(F.avg("_event")).first()[0]
    scored = forest.fit(train).transform(ready)
    return scored.withColumn("risk", 0.99 * F.col("_share") + 0.01 * F.lit(overall)).drop(FEATURES, "_event", "_share")


# -------------------------------------------------------------- metrics


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """``label, prediction, count`` for every pair that occurs; rows are true labels."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))


def _per_class(predictions: DataFrame) -> DataFrame:
    cm = confusion_matrix(predictions)
    tp = cm.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("cls"), F.col("count").alias("tp"))
    true_n = cm.groupBy(F.col("label").alias("cls")).agg(F.sum("count").alias("support"))
    pred_n = cm.groupBy(F.col("prediction").alias("cls")).agg(F.sum("count").alias("predicted"))
    classes = true_n.select("cls").union(pred_n.select("cls")).distinct()
    joined = (
        classes.join(tp, "cls", "left").join(true_n, "cls", "left").join(pred_n, "cls", "left").fillna(0, ["tp", "support", "predicted"])
    )
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    per = joined.select("cls", "tp", "support", p.alias("precision"), r.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return per.withColumn("f1", f1)


def classification_report(predictions: DataFrame) -> DataFrame:
    """Per-class, ``weighted`` and ``micro`` precision, recall and F1, with support.

    Undefined ratios are 0.  ``weighted`` averages by true-class support;
    ``micro`` pools all rows, so all three equal accuracy.
    """
    per = _per_class(predictions)
    classes = per.select(
        F.col("cls").cast("string").alias("class"), "precision", "recall", "f1", F.col("support").cast("bigint")
    )
    n = F.sum("support")
    weighted = per.agg(
        F.lit("weighted").alias("class"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"),
        n.cast("bigint").alias("support"),
    )
    acc = F.sum("tp") / F.sum("support")
    micro = per.agg(
        F.lit("micro").alias("class"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
        F.sum("support").cast("bigint").alias("support"),
    )
    return classes.unionByName(weighted).unionByName(micro)


def classifier_score(predictions: DataFrame) -> DataFrame:
    """One row: ``weighted_f1`` (support-weighted per-class F1) and ``accuracy``, both 0..1."""
    per = _per_class(predictions)
    return per.agg(
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
    )


# ------------------------------------------------------------- clustering


def kmeans_fit(df: DataFrame, cols: Sequence[str], k: int = 2, seed: int = 1, max_iter: int = 20) -> KMeansModel:
    """k-means on unscaled features (k-means|| initialisation)."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=FEATURES, predictionCol="cluster").fit(
        assemble_features(df, cols)
    )


def kmeans_assign(model: KMeansModel, df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Each row's nearest centre (squared Euclidean; ties to the lower cluster)."""
    return model.transform(assemble_features(df, cols)).select(*keep, F.col("cluster").cast("int"))


def kmeans_centers(model: KMeansModel, cols: Sequence[str]) -> DataFrame:
    """``cluster, feature, value`` for every coordinate of every centre."""
    rows = [
        (i, name, float(v)) for i, centre in enumerate(model.clusterCenters()) for name, v in zip(cols, centre)
    ]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "cluster INT, feature STRING, value DOUBLE")


# -------------------------------------------------------------- regression

# Elastic-net settings shared by the regression jobs.
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8
MAX_ITER = 10


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model in original units, with its training history."""

    intercept: float
    coefficients: tuple[float, ...]
    iterations: int
    objective_history: tuple[float, ...]

    def predict(self, cols: Sequence[str]) -> Column:
        out = F.lit(self.intercept)
        for c, b in zip(cols, self.coefficients):
            out = out + F.col(c).cast("double") * F.lit(b)
        return out


def _moments(df: DataFrame, label: str, cols: Sequence[str]):
    """Count, means, sample standard deviations and the Gram matrix in one aggregation pass."""
    names = [label, *cols]
    x = [F.col(c).cast("double") for c in names]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(v).alias(f"s{i}") for i, v in enumerate(x)]
    aggs += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(len(x)) for j in range(i, len(x))]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    k = len(names)
    mean = [row[f"s{i}"] / n for i in range(k)]
    cov = [[0.0] * k for _ in range(k)]
    for i in range(k):
        for j in range(i, k):
            c = (row[f"p{i}_{j}"] - n * mean[i] * mean[j]) / n
            cov[i][j] = cov[j][i] = c
    return n, mean, cov


def elastic_net_regression(
    df: DataFrame,
    label: str,
    cols: Sequence[str],
    reg_param: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET_PARAM,
    max_iter: int = MAX_ITER,
    tol: float = 1e-12,
) -> LinearFit:
    """Elastic-net least squares with an unpenalised intercept, on standardized data.

    Minimises ``mean((y_s - X_s w)^2) / 2 + reg / s * (a * |w|_1 + (1 - a) / 2 * |w|^2)``
    where features and label are centred and scaled to unit (sample) standard
    deviation and ``s`` is the label's deviation before scaling, as
    ``pyspark.ml`` weighs the penalty.  The data are read once: one distributed aggregation yields the
    means and the Gram matrix, and coordinate descent runs on that small
    ``p x p`` system.  Each iteration is one sweep over the coordinates
    followed by an exact solve on the current sign pattern.
    """
    n, mean, cov = _moments(df, label, cols)
    k = len(cols) + 1
    ddof = n / (n - 1) if n > 1 else 1.0
    sd = [math.sqrt(cov[i][i] * ddof) if cov[i][i] > 0 else 1.0 for i in range(k)]
    # Correlations of the standardized columns: index 0 is the label.
    corr = [[cov[i][j] / (sd[i] * sd[j]) for j in range(k)] for i in range(k)]
    g = [[corr[i + 1][j + 1] for j in range(k - 1)] for i in range(k - 1)]
    c = [corr[i + 1][0] for i in range(k - 1)]
    l1 = reg_param / sd[0] * elastic_net
    l2 = reg_param / sd[0] * (1.0 - elastic_net)
    w = [0.0] * (k - 1)

    def objective(w):
        quad = corr[0][0] - 2 * sum(ci * wi for ci, wi in zip(c, w))
        quad += sum(w[i] * g[i][j] * w[j] for i in range(k - 1) for j in range(k - 1))
        return quad / 2 + l1 * sum(abs(v) for v in w) + l2 / 2 * sum(v * v for v in w)

    history = [objective(w)]
    iterations = 0
    for _ in range(max_iter):
        iterations += 1
        moved = 0.0
        for j in range(k - 1):
            rho = c[j] - sum(g[j][m] * w[m] for m in range(k - 1) if m != j)
            new = math.copysign(max(abs(rho) - l1, 0.0), rho) / (g[j][j] + l2)
            moved = max(moved, abs(new - w[j]))
            w[j] = new
        # Exact minimum on the current sign pattern; it never raises the objective.
        active = [j for j in range(k - 1) if w[j] != 0.0]
        if active:
            a = np.array([[g[i][j] + (l2 if i == j else 0.0) for j in active] for i in active])
            b = np.array([c[i] - l1 * math.copysign(1.0, w[i]) for i in active])
            exact = np.linalg.solve(a, b)
            if all(math.copysign(1.0, v) == math.copysign(1.0, w[i]) and v != 0.0 for v, i in zip(exact, active)):
                for v, i in zip(exact, active):
                    moved = max(moved, abs(float(v) - w[i]))
                    w[i] = float(v)
        history.append(objective(w))
        if moved <= tol:
            break
    beta = [w[i] * sd[0] / sd[i + 1] for i in range(k - 1)]
    intercept = mean[0] - sum(b * m for b, m in zip(beta, mean[1:]))
    return LinearFit(intercept, tuple(beta), iterations, tuple(history))


def coefficient_rows(model, cols: Sequence[str]) -> DataFrame:
    """``term, coefficient`` rows: ``intercept`` then one per feature."""
    spark = SparkSession.getActiveSession()
    rows = [("intercept", float(model.intercept))] + [(c, float(v)) for c, v in zip(cols, model.coefficients)]
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE")


def regression_summary(fit: LinearFit, df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """One row: training ``rmse``, ``r2``, ``iterations`` and ``final_objective``.

    RMSE and r squared come from one aggregation over the model's residuals.
    """
    y = F.col(label).cast("double")
    resid = y - fit.predict(cols)
    stats = df.agg(
        F.avg(resid * resid).alias("mse"),
        F.sum(resid * resid).alias("ssr"),
        (F.sum(y * y) - F.sum(y) * F.sum(y) / F.count(F.lit(1))).alias("sst"),
    ).first()
    r2 = 1.0 - stats["ssr"] / stats["sst"] if stats["sst"] else 0.0
    spark = df.sparkSession
    row = (math.sqrt(stats["mse"]), r2, fit.iterations, fit.objective_history[-1])
    return spark.createDataFrame([row], "rmse DOUBLE, r2 DOUBLE, iterations INT, final_objective DOUBLE")


def regression_residuals(fit: LinearFit, df: DataFrame, label: str, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``label - prediction`` for each row, with the ``keep`` columns."""
    return df.select(*keep, (F.col(label).cast("double") - fit.predict(cols)).alias("residual"))


def filled_regression(rows: DataFrame, label: str, training: Column, features: Sequence[str]) -> DataFrame:
    """Add ``estimate``, a ridge regression of ``label`` on ``features`` learned from the rows where ``training`` holds.

    Missing features take their mean over the training rows.  Without training
    rows every estimate is 0.
    """
    train = rows.where(training)
    means = train.agg(F.count("*").alias("_n"), *[F.coalesce(F.avg(f), F.lit(0.0)).alias(f) for f in features]).first()
    if not means["_n"]:
        return rows.withColumn("estimate", F.lit(0.0))
    filled = {f"_x_{f}": F.coalesce(F.col(f).cast("double"), F.lit(means[f])) for f in features}
    ready = assemble_features(rows.withColumns(filled), list(filled))
    model = LinearRegression(
        featuresCol=FEATURES, labelCol=label, predictionCol="estimate", regParam=1e-3, elasticNetParam=0.0, solver="normal"
    ).fit(ready.where(training))
    return model.transform(ready).drop(FEATURES, *filled)


def logistic_regression(df: DataFrame, label: str, cols: Sequence[str], family: str = "binomial",
                        max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
                        elastic_net: float = ELASTIC_NET_PARAM) -> LogisticRegressionModel:
    """Elastic-net logistic regression (``binomial`` or ``multinomial`` softmax)."""
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=label, maxIter=max_iter, regParam=reg_param,
                            elasticNetParam=elastic_net, family=family, standardization=True, fitIntercept=True)
    return lr.fit(assemble_features(df, cols))


def multinomial_coefficient_rows(model: LogisticRegressionModel, cols: Sequence[str]) -> DataFrame:
    """``class, term, coefficient`` rows from the coefficient matrix and intercept vector."""
    spark = SparkSession.getActiveSession()
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    for k in range(matrix.shape[0]):
        rows.append((k, "intercept", float(intercepts[k])))
        rows += [(k, c, float(matrix[k][i])) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "class INT, term STRING, coefficient DOUBLE")
