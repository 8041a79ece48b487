"""Model-based analyses: gap imputation, forecasting, profile clusters,
bootstrap intervals, hourly anomalies and link-sharing components.

All fitting is distributed: models are sums and means over grouped rows, the
only driver-side work is solving systems whose size is bounded by the number
of months and years (or reading back a clustering's few centroids).
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.config import DEFAULTS, SUMMER_MONTHS
from roadpulse.functions.columns import index_period, null_skipping_sum, volume_index_from_sums
from roadpulse.operators.components import connected_components
from roadpulse.operators.fixed_effects import fit_effects
from roadpulse.plans.catalog import build_point_catalog, build_points_on_roads
from roadpulse.plans.counts import point_hours_of
from roadpulse.plans.index import build_summer_point_index
from roadpulse.plans.series import build_dense_monthly, gated_facts
from roadpulse.sources.tables import Tables


def _on_roads(t: Tables) -> DataFrame:
    return build_points_on_roads(build_point_catalog(t.points, None), t.road_links)


# ------------------------------------------------------------- gap imputation

def mdt_gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps of the tourist-road series from a point + month + year model of log MDT.

    The model is fitted by least squares on observed months with MDT above 0;
    a gap gets ``exp(a + b + c)``, or NULL where the data do not determine it.
    """
    t = Tables(spark, data_dir)
    dense = build_dense_monthly(t.monthly_traffic, _on_roads(t))
    observed = dense.where(F.col("mdt") > 0).select("trp_id", "month", "year", F.log("mdt").alias("y"))
    fit = fit_effects(observed, "trp_id", "y")
    predicted = fit.predict(dense)
    fill = F.when(F.col("mdt").isNotNull(), F.col("mdt")).otherwise(F.exp("fitted"))
    return predicted.select(
        "trp_id", "year", "month",
        fill.alias("mdt_filled"),
        (F.col("mdt").isNull() & F.col("fitted").isNotNull()).alias("imputed"),
    )


# ------------------------------------------------------------------ forecast

def summer_mdt_forecast(
    spark: SparkSession,
    data_dir: str,
    target_year: int = 2023,
    month: int = 7,
    min_rows: int = 12,
    min_coverage: float = DEFAULTS.min_coverage,
    network_growth: bool = False,
) -> DataFrame:
    """Forecast a summer month's MDT per tourist-road point from its published history.

    Training uses gated months before ``target_year`` only.  Point levels
    persist from year to year, so the forecast is the point's latest observed
    value of the month; with ``network_growth`` it is also grown by the
    network's median year-on-year ratio (same point and month, consecutive
    years, latest training year) for each year up to the target.  A point
    without that month gets the value of a point + month + year least-squares
    model of log MDT for the latest training year, else its mean MDT.
    """
    t = Tables(spark, data_dir)
    on_roads = _on_roads(t).select("trp_id")
    train = gated_facts(t.monthly_traffic, None, min_coverage, on_roads).where(
        F.col("mdt").isNotNull() & (F.col("year") < target_year)
    )
    in_month = F.col("month") == month
    eligible = train.groupBy("trp_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg("mdt").alias("_mean"),
        F.max_by(F.when(in_month, F.col("mdt")), F.when(in_month, F.col("year"))).alias("_last_value"),
        F.max(F.when(in_month, F.col("year"))).alias("_last_year"),
    ).where(F.col("_rows") >= min_rows)

    growth = 1.0
    if network_growth:
        prev = train.select("trp_id", "month", (F.col("year") + 1).alias("year"), F.col("mdt").alias("_prev"))
        ratios = train.join(prev, ["trp_id", "month", "year"]).where(F.col("_prev") > 0)
        growth_row = ratios.groupBy("year").agg(
            F.percentile_approx(F.col("mdt") / F.col("_prev"), 0.5, 10000).alias("g")
        ).orderBy(F.col("year").desc()).limit(1).collect()
        growth = float(growth_row[0]["g"]) if growth_row and growth_row[0]["g"] else 1.0

    positive = train.where(F.col("mdt") > 0).select("trp_id", "month", "year", F.log("mdt").alias("y"))
    fit = fit_effects(positive, "trp_id", "y")
    latest = max(fit.years) if fit.years else target_year - 1
    query = eligible.select(
        "trp_id", F.lit(month).alias("month"), F.lit(latest).alias("year"), "_mean", "_last_value", "_last_year"
    )
    predicted = fit.predict(query)
    carried = F.col("_last_value") * F.pow(F.lit(growth), F.lit(target_year) - F.col("_last_year"))
    forecast = F.coalesce(carried, F.exp("fitted"), F.col("_mean"))
    return predicted.select("trp_id", F.greatest(forecast, F.lit(0.0)).alias("predicted_mdt"))


# ------------------------------------------------------------ profile clusters

def point_profile_clusters(
    spark: SparkSession, data_dir: str, k: int = 3, min_coverage: float = DEFAULTS.min_coverage, seed: int = 7
) -> DataFrame:
    """Cluster points by the shape of their seasonal profile (monthly MDT relative to the point's mean).

    Each point's profile has twelve features, the mean gated MDT of each
    calendar month divided by the point's overall mean (months without data
    count as 1).  K-means runs distributed; clusters are then named by the
    summer share of their centroid: the highest is ``summer``, the lowest
    ``commuter``, others ``mixed``.
    """
    gated = gated_facts(Tables(spark, data_dir).monthly_traffic, None, min_coverage).where(
        F.col("mdt").isNotNull()
    )
    per_point = gated.groupBy("trp_id").agg(
        F.avg("mdt").alias("_mean"),
        F.count(F.lit(1)).alias("n_months"),
        *[F.avg(F.when(F.col("month") == m, F.col("mdt"))).alias(f"m{m}") for m in range(1, 13)],
    ).where(F.col("_mean") > 0)
    shaped = per_point.select(
        "trp_id", "n_months",
        *[F.coalesce(F.col(f"m{m}") / F.col("_mean"), F.lit(1.0)).alias(f"r{m}") for m in range(1, 13)],
    ).withColumn("summer_ratio", sum(F.col(f"r{m}") for m in SUMMER_MONTHS) / F.lit(len(SUMMER_MONTHS)))
    features = VectorAssembler(inputCols=[f"r{m}" for m in range(1, 13)], outputCol="features").transform(shaped)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centers = model.clusterCenters()
    summer_of = {i: float(sum(c[m - 1] for m in SUMMER_MONTHS) / len(SUMMER_MONTHS)) for i, c in enumerate(centers)}
    order = sorted(summer_of, key=summer_of.get)
    names = {cid: ("summer" if cid == order[-1] else "commuter" if cid == order[0] else "mixed") for cid in order}
    name_col = F.lit("mixed")
    for cid, name in names.items():
        name_col = F.when(F.col("cluster") == cid, F.lit(name)).otherwise(name_col)
    return model.transform(features).select(
        "trp_id", F.col("cluster").cast("int").alias("cluster"), name_col.alias("profile"),
        "summer_ratio", "n_months",
    )


# ------------------------------------------------------------------- bootstrap

def _poisson_one(u) -> F.Column:
    """Draw from Poisson(1) by inverting its distribution function at uniform ``u``."""
    cdf, p, draws = 0.0, math.exp(-1.0), None
    for kk in range(12):
        cdf += p
        draws = F.when(u < F.lit(cdf), F.lit(kk)) if draws is None else draws.when(u < F.lit(cdf), F.lit(kk))
        p /= kk + 1
    return draws.otherwise(F.lit(12))


def bootstrap_network_index_interval(
    spark: SparkSession,
    data_dir: str,
    replicates: int = 400,
    level: float = 0.95,
    seed: int = 20220701,
) -> DataFrame:
    """Percentile interval of the network summer index by resampling points.

    Uses the Poisson bootstrap: in each replicate every point gets an
    independent Poisson(1) weight, derived from a hash of (seed, point,
    replicate), so the draw is reproducible and needs no coordination.  Points
    are first reduced to their yearly volume sums, so the replicate expansion
    is points x replicates, independent of the raw row count.
    """
    t = Tables(spark, data_dir)
    summer = build_summer_point_index(t.point_index, _on_roads(t))
    per_point = summer.groupBy("year", "trp_id").agg(
        null_skipping_sum("base_volume").alias("b"), null_skipping_sum("calculation_volume").alias("c")
    )
    estimate = per_point.groupBy("year").agg(
        volume_index_from_sums(F.sum("b"), F.sum("c")).alias("summer"),
        F.count(F.lit(1)).alias("n_points"),
    )
    draws = per_point.withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("trp_id"), F.col("r")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    weighted = draws.withColumn("w", _poisson_one(u))
    rep = weighted.groupBy("year", "r").agg(
        volume_index_from_sums(F.sum(F.col("w") * F.col("b")), F.sum(F.col("w") * F.col("c"))).alias("idx")
    )
    alpha = (1.0 - level) / 2.0
    interval = rep.groupBy("year").agg(
        F.percentile("idx", F.lit(alpha)).alias("lower"),
        F.percentile("idx", F.lit(1.0 - alpha)).alias("upper"),
        F.count("idx").alias("n_replicates"),
    )
    return estimate.join(interval, "year", "left").select(
        index_period("year").alias("index_period"), "summer", "lower", "upper", "n_points", "n_replicates"
    )


# ------------------------------------------------------------------- anomalies

def _median(c) -> F.Column:
    return F.percentile_approx(c, 0.5, 10000)


def hourly_volume_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 5.0, min_scale: float = 0.05
) -> DataFrame:
    """Point hours whose volume departs strongly from the point's weekly and seasonal pattern.

    Expected log volume = the point's median ``log1p`` volume for the weekday
    and hour, plus the point's median deviation in that calendar month; medians
    keep a spike from shifting the pattern it is judged against.  The score is
    the residual over a robust scale (1.4826 x median absolute residual of the
    point, at least ``min_scale`` in log units so that a very regular point
    is not flagged for tiny wiggles); hours with ``|score| > threshold`` are
    returned.
    """
    ph = point_hours_of(Tables(spark, data_dir).hourly_counts).select(
        "trp_id", "hour_start", "volume",
        (F.weekday("hour_start") + 1).alias("weekday"), F.hour("hour_start").alias("hour"),
        F.month("hour_start").alias("month"), F.log1p("volume").alias("lv"),
    )
    # Point hours are bounded per point (8,784 a year), so one shuffle by point
    # serves all three per-point windows below without further exchanges.
    by_point = ph.repartition("trp_id")
    cell = Window.partitionBy("trp_id", "weekday", "hour")
    season = Window.partitionBy("trp_id", "month")
    point = Window.partitionBy("trp_id")
    fitted = (
        by_point.withColumn("weekly", _median("lv").over(cell))
        .withColumn("seasonal", _median(F.col("lv") - F.col("weekly")).over(season))
        .withColumn("resid", F.col("lv") - F.col("weekly") - F.col("seasonal"))
        .withColumn("scale", F.greatest(F.lit(1.4826) * _median(F.abs("resid")).over(point), F.lit(min_scale)))
    )
    scored = fitted.withColumn("score", F.col("resid") / F.col("scale"))
    return scored.where(F.abs("score") > threshold).select(
        "trp_id", "hour_start", "volume",
        F.expm1(F.col("weekly") + F.col("seasonal")).alias("expected_volume"), "score",
    )


# ------------------------------------------------------------------ components

def road_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of roads joined by shared link sequences, directly or through other roads."""
    links = Tables(spark, data_dir).road_links
    return connected_components(links, "road_id", "link_id").select(
        "road_id", "component_id", F.col("component_size").cast("bigint").alias("component_size")
    )
