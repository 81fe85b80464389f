"""Customer behaviour segments from purchase features, clustered with k-means."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from tillroll.session import checkpoint_dir

FEATURES = ["log_revenue", "log_carts", "log_units", "recency_years"]


def customer_features(fact: DataFrame, user_dim: DataFrame, as_of: Column) -> DataFrame:
    """One row per buying customer: purchase counts, money, recency and city.

    Facts are reduced per user (map-side partial aggregation) before the user
    dimension joins, so the join moves one row per customer.  Model inputs are
    log-scaled counts and money (negative totals count as zero) and the years
    since the last order; a customer without a dated order is as old as the
    oldest possible order, so recency never stays undefined.
    """
    per_user = (fact.where(F.col("user_id").isNotNull())
                    .groupBy("user_id")
                    .agg(F.count_distinct("cart_id").alias("n_carts"),
                         F.count(F.lit(1)).alias("n_lines"),
                         F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                         F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)")
                          .alias("revenue"),
                         F.max("order_date").alias("last_order_date")))
    recency = F.datediff(as_of.cast("date"), F.col("last_order_date"))
    with_features = per_user.select(
        "*",
        recency.alias("recency_days"),
        F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0))).alias("log_revenue"),
        F.log1p(F.col("n_carts").cast("double")).alias("log_carts"),
        F.log1p(F.greatest(F.col("units").cast("double"), F.lit(0.0))).alias("log_units"))
    oldest = with_features.agg(F.max("recency_days")).scalar()
    with_features = with_features.withColumn(
        "recency_years", F.coalesce(F.col("recency_days"), F.lit(oldest), F.lit(0)).cast("double") / 365.0)
    return with_features.join(user_dim.select("user_id", "city"), "user_id", "left")


def customer_segments(fact: DataFrame, user_dim: DataFrame, k: int, seed: int,
                      as_of: Column) -> DataFrame:
    """Assign every buying customer to one of ``k`` behaviour segments.

    ``as_of`` is the date recency is measured from.

    Standardised features feed Spark's distributed k-means (k-means|| start,
    fixed seed) over the checkpointed features; each iteration ships only the ``k`` centres to the executors.
    Segment numbers are ordered by the centre's log revenue, so segment 0 holds
    the lowest spenders and the numbering is stable across refits.
    """
    checkpoint_dir(fact.sparkSession)
    features = customer_features(fact, user_dim, as_of).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="_cluster", k=k, seed=seed, maxIter=30),
    ])
    model = pipeline.fit(features)
    centres = model.stages[-1].clusterCenters()
    by_revenue = sorted(range(len(centres)), key=lambda c: (centres[c][0], c))
    order = F.create_map(*[F.lit(v) for c, rank in zip(by_revenue, range(len(centres)))
                           for v in (c, rank)])
    assigned = model.transform(features)
    return assigned.select(
        "user_id", "city", "n_carts", "n_lines", "units", "revenue", "recency_days",
        F.element_at(order, F.col("_cluster")).cast("int").alias("segment"))
