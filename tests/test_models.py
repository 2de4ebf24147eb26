"""Model queries meet their quality bars on held-out data."""

import numpy as np
from pyspark.sql import functions as F

from stockframe.models import clusters, lead_time, returns
from stockframe.plans.datasets import current_purchase_orders
from stockframe.sources.tables import read_table


def _kmeans_sse(points, k, seed):
    rng = np.random.default_rng(seed)
    centers = [points[rng.integers(len(points))]]
    for _ in range(1, k):
        d = np.min(((points[:, None, :] - np.array(centers)[None]) ** 2).sum(-1), axis=1)
        centers.append(points[rng.choice(len(points), p=d / d.sum())])
    centers = np.array(centers)
    for _ in range(100):
        labels = ((points[:, None, :] - centers[None]) ** 2).sum(-1).argmin(1)
        new = np.array([points[labels == j].mean(0) if (labels == j).any() else centers[j] for j in range(k)])
        if np.allclose(new, centers):
            break
        centers = new
    return ((points - centers[labels]) ** 2).sum()


def test_clusters_close_to_best_of_five_kmeans(spark, sf001):
    profiles = clusters.seasonal_profiles(spark, sf001).toPandas().set_index("sku")
    assigned = clusters.sku_demand_clusters(spark, sf001).toPandas().set_index("sku")["cluster"]
    assert set(assigned.index) == set(profiles.index)
    assert assigned.between(0, 7).all()
    x = profiles.loc[assigned.index].to_numpy()
    sse = sum(((x[assigned.to_numpy() == c] - x[assigned.to_numpy() == c].mean(0)) ** 2).sum() for c in set(assigned))
    best = min(_kmeans_sse(x, 8, seed) for seed in range(5))
    assert sse <= 1.05 * best


def _auc(labels, scores):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


def test_return_risk_auc(spark, sf001):
    scored = returns.return_risk_model(spark, sf001)
    labels = returns.labelled_lines(spark, sf001).select("line_id", "label")
    pdf = scored.join(labels, "line_id").toPandas()
    assert pdf["p_return"].between(0, 1).all()
    assert _auc(pdf["label"].to_numpy(), pdf["p_return"].to_numpy()) >= 0.60


def test_lead_time_beats_supplier_median(spark, sf001):
    current = current_purchase_orders(read_table(spark, sf001, "purchase_orders"))
    lines = lead_time.training_lines(current).join(current.select("po_line_id", "due_on"), "po_line_id")
    pdf = lines.withColumn("d", F.datediff("ordered_on", F.lit("2000-01-01"))).toPandas().sort_values(["d", "po_line_id"])
    n_train = int(len(pdf) * 0.8)
    train_ids = pdf["po_line_id"].iloc[:n_train].tolist()
    train = lines.where(F.col("po_line_id").isin(train_ids))
    test = current.join(lines.where(~F.col("po_line_id").isin(train_ids)).select("po_line_id", "lead_days"), "po_line_id")
    per_supplier, overall = lead_time.fit_lead_times(train)
    predicted = lead_time.predict_lead_days(test, per_supplier, overall).toPandas()
    model_mae = (predicted["predicted_lead_days"] - predicted["lead_days"]).abs().mean()
    train_pdf = pdf.iloc[:n_train]
    medians = train_pdf.groupby(train_pdf["supplier_code"].fillna("<null>"))["lead_days"].median()
    test_pdf = predicted.assign(key=predicted["supplier_code"].fillna("<null>"))
    baseline = test_pdf["key"].map(medians).fillna(train_pdf["lead_days"].median())
    assert model_mae <= (baseline - test_pdf["lead_days"]).abs().mean()
