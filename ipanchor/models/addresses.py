"""Classify IP addresses by their sighting behaviour. The IP string itself is never a feature."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipanchor.functions.clock import arrival_day
from ipanchor.functions.coordinates import has_valid_position
from ipanchor.operators.snapshots import checkpoint
from ipanchor.stages.sightings import datacenter_ips, has_ssid_and_bssid

# Counts are log-transformed because they span orders of magnitude. This also lets a linear model
# capture their ratios, such as devices per sighting.
FEATURES = (
    "ln(events)",
    "log1p(names)",
    "log1p(access_points)",
    "log1p(devices)",
    "log1p(days)",
    "log1p(areas)",
    "log1p(span_days)",
    "pow(log1p(span_days), 2) / 5",
    "log1p(scatter_days)",
    "log1p(scatter_km)",
    "placed / events",
)

# Maps each approximate distinct count to its source column. The error is negligible after the log
# transform, and coarse sketches let all five counts share one small shuffle.
_DISTINCT_COUNT_COLUMNS = {
    "names": "ssid",
    "access_points": "bssid",
    "devices": "ifa",
    "days": "day",
    "areas": "area",
}
_APPROX_COUNT_RSD = 0.1

# Enough to keep the weights finite when the classes are perfectly separable.
_REGULARISATION = 1e-3
_KM_PER_DEGREE = 111


def build_ip_features(sightings: DataFrame) -> DataFrame:
    """Aggregate counts, time span and dispersion per IP, across all countries and dates."""
    has_position = has_valid_position()
    has_wifi_ids = has_ssid_and_bssid()
    day = F.unix_date(F.try_to_date(arrival_day().cast("string"), "yyyyMMdd"))
    grid_cell = F.expr("floor(latitude * 20) * 10000 + floor(longitude * 20)")
    dispersion_sql = f"{_KM_PER_DEGREE} * sqrt(var_pop(latitude) + var_pop(longitude))"
    return (
        sightings.filter("ip IS NOT NULL")
        .select(
            "ip",
            "ifa",
            *[F.when(has_wifi_ids, F.col(c)).alias(c) for c in ("ssid", "bssid")],
            *[
                F.when(has_position, F.col(c)).alias(c)
                for c in ("latitude", "longitude")
            ],
            F.when(has_position, grid_cell).alias("area"),
            F.when(F.col("ptime").between(1970010100, 2099123123), day).alias("day"),
        )
        .groupBy("ip")
        .agg(
            F.count("*").alias("events"),
            F.count("area").alias("placed"),
            *[
                F.approx_count_distinct(c, _APPROX_COUNT_RSD).alias(n)
                for n, c in _DISTINCT_COUNT_COLUMNS.items()
            ],
            F.expr("max(day) - min(day) AS span_days"),
            # Round for determinism: the low-order bits of a variance depend on row order.
            F.expr("round(stddev_pop(day), 6) AS scatter_days"),
            F.expr(f"round({dispersion_sql}, 4) AS scatter_km"),
        )
        .fillna(0)
    )


def fit_and_score(ip_features: DataFrame, label: Column) -> DataFrame:
    """Fit a logistic regression to the rows whose ``label`` is not null; add ``score`` to all rows.

    If either class has no examples, training is skipped and every row gets the same score.
    """
    df = checkpoint(ip_features.withColumn("label", label.cast("double")))
    num_labelled, num_positive = df.agg(
        F.count("label"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positive in (0, num_labelled):
        return df.drop("label").withColumn(
            "score", F.lit((num_positive + 1) / (num_labelled + 2))
        )

    features = array_to_vector(F.expr(f"array({', '.join(FEATURES)})")).alias(
        "features"
    )
    # Newton's method (IRLS) needs about ten passes over the data; gradient methods need a hundred.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARISATION
    ).fit(df.filter("label IS NOT NULL").select(features, "label"))
    # Round the weights so that scores do not depend on task completion order.
    weights = zip([model.intercept, *model.coefficients], ["1", *FEATURES])
    log_odds = " + ".join(f"{weight:.6f}D * ({feature})" for weight, feature in weights)
    return df.drop("label").withColumn("score", F.expr(f"1 / (1 + exp(-({log_odds})))"))


def score_fixed_ips(sightings: DataFrame, ip_labels: DataFrame) -> DataFrame:
    """Score how likely each observed IP is to have a fixed location, using non-holdout labels."""
    train_labels = ip_labels.filter("NOT holdout").select("ip", "is_fixed")
    ip_features = build_ip_features(sightings).join(train_labels, "ip", "left")
    scored = fit_and_score(ip_features, F.col("is_fixed"))
    return scored.selectExpr("ip", "events", "score", "score >= 0.5D AS predicted")


def score_datacenter_ips(sightings: DataFrame, datacenters: DataFrame) -> DataFrame:
    """Score how closely each observed IP's behaviour matches that of known data centre IPs.

    IPs ending in 0, 1 or 2 are held out of training for model evaluation.
    """
    listed_ips = datacenter_ips(datacenters).withColumn("listed", F.lit(True))
    ip_features = (
        build_ip_features(sightings)
        .join(listed_ips, "ip", "left")
        .fillna({"listed": False})
        .withColumn("holdout", F.substring("ip", -1, 1).isin("0", "1", "2"))
    )
    scored = fit_and_score(ip_features, F.expr("IF(holdout, NULL, listed)"))
    return scored.select("ip", "listed", "holdout", "score")
