"""Customers behind the user accounts, and who of them will buy again."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, functions as F

from tillroll.functions.text import strip_space
from tillroll.operators.common import stored
from tillroll.operators.components import smallest_reachable

PERIODS = 6     # earlier periods that the purchase model learns from
FEATURES = ["log_days", "log_recency", "log_tenure", "log_rate", "log_last_period", "log_last_three"]


def match_accounts(users: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Accounts that share an email address, directly or through other accounts, as one customer.

    Case and outer whitespace of an address do not matter; null and blank ones
    match nothing.  ``customer_id`` is the smallest account of the group.  Each
    account is linked only to the smallest one with the same address, so an
    address that many accounts give costs one link for each of them.
    """
    given = users.select(F.col("id").alias("user_id"), "email").unionByName(user_dim.select("user_id", "email"))
    emails = stored(given.select("user_id", F.lower(strip_space(F.col("email"))).alias("email")).distinct(), "emails")
    named = emails.where(F.col("email") != "")
    least = named.groupBy("email").agg(F.min("user_id").alias("b"))
    links = named.join(least, "email").select(F.col("user_id").alias("a"), "b")
    accounts = emails.select(F.col("user_id").alias("node"), F.col("user_id").alias("least")).distinct()
    groups = smallest_reachable(accounts, links).select(F.col("node").alias("user_id"), F.col("least").alias("customer_id"))
    sizes = groups.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_accounts"))
    return groups.join(sizes, "customer_id").select("user_id", "customer_id", "n_accounts")


def purchase_features(fact: DataFrame, as_of: str, days: int) -> DataFrame:
    """Each customer's purchase days as seen at ``as_of`` (period 0) and at the starts of earlier periods.

    ``bought`` tells whether the customer bought within the period that began
    then; it is 0 for period 0, whose days are not read.  A customer has one row
    for each day with a purchase, so repeated loads of a cart change nothing.
    """
    today = F.lit(as_of).cast("date")
    bought_on = fact.where(F.col("user_id").isNotNull() & (F.col("order_date") < today)).select("user_id", "order_date").distinct()
    ago = F.datediff(F.date_sub(today, F.col("period") * days), F.col("order_date"))
    seen = (bought_on.withColumn("period", F.explode(F.sequence(F.lit(0), F.lit(PERIODS)))).withColumn("ago", ago)
            .groupBy("user_id", "period").agg(
                F.count_if(F.col("ago") > 0).alias("n"), F.min(F.when(F.col("ago") > 0, F.col("ago"))).alias("recency"),
                F.max("ago").alias("tenure"), F.count_if(F.col("ago").between(1, days)).alias("last_period"),
                F.count_if(F.col("ago").between(1, 3 * days)).alias("last_three"),
                F.count_if(F.col("ago").between(1 - days, 0)).alias("next"))
            .where(F.col("n") > 0))
    return seen.select("user_id", "period", (F.col("next") > 0).cast("double").alias("bought"),
                       F.log1p("n").alias("log_days"), F.log1p("recency").alias("log_recency"), F.log1p("tenure").alias("log_tenure"),
                       F.log1p(F.col("n") * days / F.col("tenure")).alias("log_rate"),
                       F.log1p("last_period").alias("log_last_period"), F.log1p("last_three").alias("log_last_three"))


def next_purchase(fact: DataFrame, as_of: str, days: int) -> DataFrame:
    """Chance that each earlier customer buys within ``days`` days from ``as_of`` on.

    A logistic regression learns from the earlier periods how purchase history
    and the following purchase go together.  Where these all ended alike, or none
    has a customer, everyone gets their share of buyers (0 without any).
    """
    features = stored(purchase_features(fact, as_of, days), "purchase-features")
    past, now = features.where(F.col("period") > 0), features.where(F.col("period") == 0)
    share = past.agg(F.avg("bought")).first()[0] or 0.0
    if not 0 < share < 1:
        return now.select("user_id", F.lit(share).alias("p_purchase"))
    model = LogisticRegression(labelCol="bought", regParam=1e-3).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(past))
    odds = F.lit(model.intercept)
    for name, weight in zip(FEATURES, model.coefficients.toArray().tolist()):
        odds += F.col(name) * weight
    return now.select("user_id", (1 / (1 + F.exp(-odds))).alias("p_purchase"))
