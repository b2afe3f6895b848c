"""Model jobs against brute-force fits, exact metric recomputation and quality laws."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from kiln.operators import ml
from kiln.plans import cars as C
from kiln.plans import census as CE
from kiln.plans import hospital as H


def _standardize(x):
    return (x - x.mean(0)) / x.std(0, ddof=1)


def _close(got, want, rel=0.02, abs_=0.01):
    return abs(got - want) <= max(abs_, rel * abs(want))


def _car_arrays(duck, label_sql):
    rows = duck.execute(f"SELECT length, width, height, {label_sql} FROM cars ORDER BY car_id").fetchall()
    a = np.array(rows, dtype=float)
    return a[:, :3], a[:, 3]


def test_split_is_reproducible_and_balanced(spark, root_small):
    a = {r["record_id"]: r["side"] for r in CE.census_train_test_split(spark, root_small).collect()}
    census = spark.read.parquet(f"{root_small}/census.parquet").repartition(5).orderBy("fnlwgt")
    b = {r["record_id"]: r["side"] for r in ml.split_sides(census, "record_id", [0.85, 0.15], CE.SPLIT_SEED).collect()}
    assert a == b
    n = len(a)
    share = sum(v == "train" for v in a.values()) / n
    assert abs(share - 0.85) <= 3 / math.sqrt(n)
    one = spark.createDataFrame([(rid,) for rid in list(a)[:7]], "record_id BIGINT")
    assert {r["record_id"]: r["side"] for r in ml.split_sides(one, "record_id", [0.85, 0.15], CE.SPLIT_SEED).collect()} == {
        k: a[k] for k in list(a)[:7]
    }


def _split_rows(spark, root, weights):
    census = CE._census(spark, root)
    sided = ml.split_sides(census, "record_id", weights, CE.SPLIT_SEED).collect()
    train = [r for r in sided if r["side"] == "train"]
    test = [r for r in sided if r["side"] == "test"]
    return train, test


def test_naive_bayes_matches_formula(spark, root_small):
    train, test = _split_rows(spark, root_small, [0.85, 0.15])
    n = len(train)
    counts = Counter(r["age"] for r in train)
    tot = {c: [0.0, 0.0] for c in counts}
    for r in train:
        tot[r["age"]][0] += r["education_num"]
        tot[r["age"]][1] += r["hours_per_week"]
    want = {}
    for r in test:
        best = None
        for c in sorted(counts):
            t = tot[c]
            s = math.log(counts[c] / n)
            s += r["education_num"] * math.log((t[0] + 1) / (t[0] + t[1] + 2))
            s += r["hours_per_week"] * math.log((t[1] + 1) / (t[0] + t[1] + 2))
            if best is None or s > best[0]:
                best = (s, c)
        want[r["record_id"]] = (r["age"], best[1])
    got = {r["record_id"]: (r["label"], r["prediction"]) for r in CE.census_naive_bayes(spark, root_small).collect()}
    assert got == want


def _weighted_f1(pairs):
    labels = Counter(lab for lab, _ in pairs)
    preds = Counter(p for _, p in pairs)
    tp = Counter(lab for lab, p in pairs if lab == p)
    total = 0.0
    for c, support in labels.items():
        p = tp[c] / preds[c] if preds[c] else 0.0
        r = tp[c] / support
        f = 2 * p * r / (p + r) if p + r else 0.0
        total += support / len(pairs) * f
    return total


@pytest.mark.parametrize("job,weights", [(CE.census_decision_tree, [0.85, 0.15]), (CE.census_random_forest, [0.6, 0.4])])
def test_tree_models_beat_majority_and_predict_seen_ages(spark, root_small, job, weights):
    train, test = _split_rows(spark, root_small, weights)
    rows = job(spark, root_small).collect()
    assert {r["record_id"] for r in rows} == {r["record_id"] for r in test}
    seen = {r["age"] for r in train}
    assert all(r["prediction"] in seen for r in rows)
    majority = Counter(r["age"] for r in train).most_common(1)[0][0]
    baseline = _weighted_f1([(r["age"], majority) for r in test])
    assert _weighted_f1([(r["label"], r["prediction"]) for r in rows]) >= baseline


def test_tree_is_not_below_the_majority_on_few_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    train, test = _split_rows(spark, root, [0.85, 0.15])
    counts = Counter(r["age"] for r in train)
    rows = [(r["label"], r["prediction"]) for r in CE.census_decision_tree(spark, root).collect()]
    majority = [age for age, n in counts.items() if n == max(counts.values())]
    assert _weighted_f1(rows) >= min(_weighted_f1([(r["age"], age) for r in test]) for age in majority)


def test_tree_grows_where_there_is_a_pattern(spark):
    rows = [(k, (k // 10) % 4, k // 10 % 4, k % 10) for k in range(2000)]
    df = spark.createDataFrame(rows, "id INT, y INT, a INT, b INT")
    found = ml.decision_tree(df.where("id % 5 > 0"), df.where("id % 5 = 0"), "y", ["a", "b"], keep=["id"]).collect()
    assert len(found) == 400 and all(r["label"] == r["prediction"] for r in found)


def test_naive_bayes_plan_does_not_grow_with_classes(spark):
    def plan(classes):
        df = spark.range(classes * 3).selectExpr("id", f"CAST(id % {classes} AS INT) AS y", "id % 5 AS a", "id % 7 AS b")
        return ml.naive_bayes(df, df, "y", ["a", "b"])._jdf.queryExecution().optimizedPlan().toString()

    assert abs(len(plan(400)) - len(plan(3))) < 50
    none = spark.createDataFrame([], "y INT, a INT, b INT")
    some = spark.createDataFrame([(1, 2, 3)], none.schema)
    assert ml.naive_bayes(none, some, "y", ["a", "b"]).first()["prediction"] is None


def test_metrics_match_recomputation(spark):
    # Labels with gaps and over 99, a class never predicted, an asymmetric confusion matrix.
    pairs = [(20, 20), (20, 50), (50, 50), (50, 50), (101, 20), (7, 50), (20, 20)]
    preds = spark.createDataFrame(pairs, "label INT, prediction INT")
    cm = {(r["label"], r["prediction"]): r["count"] for r in ml.confusion_matrix(preds).collect()}
    assert cm == dict(Counter(pairs))
    score = ml.classifier_score(preds).first()
    assert score["accuracy"] == pytest.approx(4 / 7)
    assert score["weighted_f1"] == pytest.approx(_weighted_f1(pairs))
    report = {r["class"]: r for r in ml.classification_report(preds).collect()}
    assert set(report) == {"20", "50", "101", "7", "weighted", "micro"}
    assert report["101"]["precision"] == 0.0 and report["101"]["recall"] == 0.0 and report["101"]["support"] == 1
    assert report["50"]["precision"] == pytest.approx(2 / 4) and report["50"]["recall"] == pytest.approx(1.0)
    assert report["micro"]["f1"] == pytest.approx(4 / 7) and report["micro"]["support"] == 7
    assert report["weighted"]["f1"] == pytest.approx(_weighted_f1(pairs))


def test_kmeans_laws(spark, root_small):
    assign = {r["encounter_id"]: r["cluster"] for r in H.visit_kmeans_assign(spark, root_small).collect()}
    centers = {(r["cluster"], r["feature"]): r["value"] for r in H.visit_kmeans_centers(spark, root_small).collect()}
    assert set(assign.values()) == {0, 1}
    visits = spark.read.parquet(f"{root_small}/hospital_visits.parquet").select("encounter_id", *H.FEATURES).collect()
    sums = {k: np.zeros(len(H.FEATURES)) for k in (0, 1)}
    n = Counter()
    for v in visits:
        x = np.array([v[f] for f in H.FEATURES], dtype=float)
        d = [sum((x[i] - centers[(k, f)]) ** 2 for i, f in enumerate(H.FEATURES)) for k in (0, 1)]
        assert assign[v["encounter_id"]] == (0 if d[0] <= d[1] else 1)
        sums[assign[v["encounter_id"]]] += x
        n[assign[v["encounter_id"]]] += 1
    for k in (0, 1):
        for i, f in enumerate(H.FEATURES):
            assert _close(centers[(k, f)], sums[k][i] / n[k], rel=0.01, abs_=1e-9)


def _enet_least_squares(x, y, lam=0.3, alpha=0.8):
    xs, ys = _standardize(x), _standardize(y[:, None])[:, 0]
    lam = lam / y.std(ddof=1)
    n, p = xs.shape
    w = np.zeros(p)
    for _ in range(20000):
        for j in range(p):
            r = ys - xs @ w + xs[:, j] * w[j]
            rho = xs[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - lam * alpha, 0) / (xs[:, j] @ xs[:, j] / n + lam * (1 - alpha))
    beta = w * y.std(ddof=1) / x.std(0, ddof=1)
    return y.mean() - beta @ x.mean(0), beta


def test_linear_regression_reaches_optimum(spark, root_small, duck_small):
    x, y = _car_arrays(duck_small, "wheel_base")
    b0, beta = _enet_least_squares(x, y)
    got = {r["term"]: r["coefficient"] for r in C.car_linear_regression(spark, root_small).collect()}
    assert _close(got["intercept"], b0)
    for name, b in zip(C.FEATURES, beta):
        assert _close(got[name], b)
    summary = C.car_regression_summary(spark, root_small).first()
    pred = got["intercept"] + x @ np.array([got[f] for f in C.FEATURES])
    assert summary["rmse"] == pytest.approx(math.sqrt(np.mean((y - pred) ** 2)))
    assert summary["r2"] == pytest.approx(1 - np.sum((y - pred) ** 2) / np.sum((y - y.mean()) ** 2))
    assert 1 <= summary["iterations"] <= 10
    resid = sorted(r["residual"] for r in C.car_regression_residuals(spark, root_small).collect())
    assert resid == pytest.approx(sorted(y - pred))


def test_linear_regression_recovers_weakly_penalised_truth(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 0.0])
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a DOUBLE, b DOUBLE, c DOUBLE, y DOUBLE")
    fit = ml.elastic_net_regression(df, "y", ["a", "b", "c"], reg_param=1e-6, max_iter=50)
    assert fit.intercept == pytest.approx(2.0, abs=1e-3)
    assert list(fit.coefficients) == pytest.approx([1.5, -0.5, 0.0], abs=1e-3)


def _enet_logistic(xs, y, lam=0.3, alpha=0.8, iters=20000):
    n, p = xs.shape
    w, b = np.zeros(p), 0.0
    step = 1.0 / (0.25 * np.linalg.eigvalsh(xs.T @ xs / n).max() + 0.25 + lam)
    for _ in range(iters):
        pr = 1 / (1 + np.exp(-(b + xs @ w)))
        gw = xs.T @ (pr - y) / n + lam * (1 - alpha) * w
        gb = np.mean(pr - y)
        w = w - step * gw
        w = np.sign(w) * np.maximum(np.abs(w) - step * lam * alpha, 0)
        b -= step * gb
    return b, w


def test_logistic_regression_reaches_optimum(spark, root_small, duck_small):
    x, y = _car_arrays(duck_small, "CASE WHEN num_of_doors = 'four' THEN 1.0 ELSE 0.0 END")
    sd, mu = x.std(0, ddof=1), x.mean(0)
    b, w = _enet_logistic((x - mu) / sd, y)
    beta = w / sd
    want = {"intercept": b - beta @ mu, **dict(zip(C.FEATURES, beta))}
    got = {r["term"]: r["coefficient"] for r in C.car_logistic_regression(spark, root_small).collect()}
    for k, v in want.items():
        assert _close(got[k], v), (k, got[k], v)


def test_multinomial_regression_reaches_optimum(spark, root_small, duck_small):
    x, y = _car_arrays(duck_small, "CASE WHEN num_of_doors = 'four' THEN 1.0 ELSE 0.0 END")
    sd, mu = x.std(0, ddof=1), x.mean(0)
    xs = (x - mu) / sd
    n, p = xs.shape
    onehot = np.stack([1 - y, y], axis=1)
    w, b = np.zeros((2, p)), np.zeros(2)
    lam, alpha = 0.3, 0.8
    step = 0.5
    for _ in range(20000):
        z = b + xs @ w.T
        z -= z.max(1, keepdims=True)
        pr = np.exp(z) / np.exp(z).sum(1, keepdims=True)
        gw = (pr - onehot).T @ xs / n + lam * (1 - alpha) * w
        w = w - step * gw
        w = np.sign(w) * np.maximum(np.abs(w) - step * lam * alpha, 0)
        b -= step * (pr - onehot).mean(0)
    b -= b.mean()
    beta = w / sd
    got = {(r["class"], r["term"]): r["coefficient"] for r in C.car_multinomial_regression(spark, root_small).collect()}
    for k in (0, 1):
        intercept = b[k] - beta[k] @ mu
        assert _close(got[(k, "intercept")], intercept), (k, got[(k, "intercept")], intercept)
        for j, f in enumerate(C.FEATURES):
            assert _close(got[(k, f)], beta[k][j]), (k, f, got[(k, f)], beta[k][j])
