"""Shopper models over a sales fact: churn scoring, value forecast and behaviour segments.

All start from one row of features per shopper, built by a single
aggregation of the line table by customer (partial aggregation, so a shopper
with very many lines costs one row per task before the shuffle), and use
Spark ML estimators, which train by distributed aggregation: no shopper table
is collected to the driver.

Held-out rows are chosen by a keyed draw of the shopper id, so the split does
not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import as_date
from basketry.functions.draws import uniform
from basketry.functions.joins import lookup
from basketry.sources.tables import new_run_dir

CHURN_FEATURES = ["tenure_days", "recency_days", "invoices", "lines_per_invoice", "invoices_last_90d",
                  "invoices_per_year"]
VALUE_FEATURES = ["year_value", "year_before_value", "quarter_value", "yearly_value", "active", "active_year_value",
                  "active_yearly_value", "first_year", "active_first_year"]
SEGMENT_FEATURES = ["days_between_invoices", "lines_per_invoice", "refill_share", "device_lines", "tenure_days",
                    "recency_days"]


def _fitted(estimator, rows: DataFrame):
    """Train, then write the model and read it back without its training summary.

    The summary refers to the session, which cannot be sent to tasks once the session has observed a write.
    """
    model, path = estimator.fit(rows), new_run_dir(rows.sparkSession, "model")
    model.write().save(path)
    return type(model).load(path)


def activity_as_of(lines: DataFrame, shoppers: DataFrame, as_of) -> DataFrame:
    """Churn features per shopper signed up by ``as_of``, from lines dated up to ``as_of``.

    A shopper without purchases gets recency equal to tenure and zero counts.
    """
    day = as_date(as_of)
    seen = lines.where(F.col("invoice_date") <= day)
    per = seen.groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"), F.count_distinct("invoice_id").alias("invoices"),
        F.count(F.lit(1)).alias("_lines"),
        F.count_distinct(F.when(F.col("invoice_date") > F.date_sub(day, 90), F.col("invoice_id")))
        .alias("invoices_last_90d"))
    members = shoppers.where(F.col("signup_date").isNotNull() & (F.col("signup_date") <= day)) \
        .select(F.col("shopper_id").alias("customer_id"), "signup_date")
    df = members.join(per, "customer_id", "left")
    tenure = F.datediff(day, F.col("signup_date")).cast("double")
    invoices = F.coalesce(F.col("invoices"), F.lit(0)).cast("double")
    return df.select(
        F.col("customer_id").alias("shopper_id"),
        tenure.alias("tenure_days"),
        F.coalesce(F.datediff(day, F.col("_last")).cast("double"), tenure).alias("recency_days"),
        invoices.alias("invoices"),
        F.coalesce(F.col("_lines") / F.col("invoices"), F.lit(0.0)).alias("lines_per_invoice"),
        F.coalesce(F.col("invoices_last_90d"), F.lit(0)).cast("double").alias("invoices_last_90d"),
        (invoices / F.greatest(tenure, F.lit(1.0)) * F.lit(365.0)).alias("invoices_per_year"))


def lost_after(lines: DataFrame, as_of, horizon_days: int) -> DataFrame:
    """Shoppers who buy in the ``horizon_days`` after ``as_of``: (shopper_id, bought)."""
    day = as_date(as_of)
    window = lines.where((F.col("invoice_date") > day) & (F.col("invoice_date") <= F.date_add(day, horizon_days)))
    return window.select(F.col("customer_id").alias("shopper_id")).distinct().withColumn("bought", F.lit(True))


def churn_model(lines: DataFrame, shoppers: DataFrame, end, seed: int, horizon_days: int = 180,
                holdout: float = 0.2, evaluate: bool = True) -> tuple[DataFrame, dict | None]:
    """Learn who is lost by a cut-off and score every shopper at ``end``.

    The model is trained on features as of ``end - horizon_days`` with the
    label "no purchase in the following ``horizon_days``", and evaluated on
    held-out shoppers. Returns (scores, metrics): scores hold the features at
    ``end``, ``p_lost`` and ``predicted_lost``; metrics hold the held-out area
    under the ROC curve, the share lost and the training and held-out sizes, or
    are None without ``evaluate``, which saves their passes over the data.
    """
    end = as_date(end)
    cutoff = F.date_sub(end, horizon_days)
    train_all = activity_as_of(lines, shoppers, cutoff).join(lost_after(lines, cutoff, horizon_days),
                                                            "shopper_id", "left")
    train_all = train_all.withColumn("label", F.col("bought").isNull().cast("double")).drop("bought") \
        .withColumn("_held", uniform(seed, "churn_holdout", F.col("shopper_id")) < F.lit(holdout))
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    train = train_all.where(~F.col("_held"))
    model = _fitted(Pipeline(stages=[assembler, scaler, lr]), train)
    metrics = _churn_metrics(model, train_all) if evaluate else None
    current = activity_as_of(lines, shoppers, end)
    scored = model.transform(current)
    p_lost = vector_to_array(F.col("probability"))[1]
    scores = scored.select("shopper_id", *CHURN_FEATURES, p_lost.alias("p_lost"),
                           (F.col("prediction") == 1.0).alias("predicted_lost"))
    return scores, metrics


def _churn_metrics(model, train_all: DataFrame) -> dict:
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    scored_test = model.transform(train_all.where(F.col("_held")))
    stats = train_all.agg(F.avg("label").alias("lost_share"),
                          F.sum((~F.col("_held")).cast("int")).alias("train_rows"),
                          F.sum(F.col("_held").cast("int")).alias("holdout_rows")).first()
    return {"holdout_auc": evaluator.evaluate(scored_test) if stats["holdout_rows"] else None,
            "lost_share": stats["lost_share"], "train_rows": stats["train_rows"],
            "holdout_rows": stats["holdout_rows"]}


def value_as_of(lines: DataFrame, shoppers: DataFrame, as_of) -> DataFrame:
    """Spending per shopper signed up by ``as_of``, from repaired lines dated up to ``as_of``.

    ``year_value`` is the revenue of the last 365 days, ``yearly_value`` that of the whole tenure per 365 days.
    ``active`` falls from 1 towards 0 with the days since the last purchase (since sign-up without one),
    and ``first_year`` is the share of a first year that the shopper has completed.
    """
    day = as_date(as_of)
    ago = F.datediff(day, "invoice_date")
    per = lines.where(ago >= 0).groupBy(F.col("customer_id").alias("shopper_id")).agg(
        F.sum("revenue").alias("_all"), F.min(ago).alias("_recency"),
        *[F.sum(F.when((ago >= lo) & (ago < hi), F.col("revenue"))).alias(name)
          for name, lo, hi in (("year_value", 0, 365), ("year_before_value", 365, 730), ("quarter_value", 0, 90))])
    tenure = F.datediff(day, "signup_date")
    df = shoppers.where(tenure >= 0).select("shopper_id", tenure.alias("_tenure")).join(per, "shopper_id", "left") \
        .fillna(0.0, ["_all", "year_value", "year_before_value", "quarter_value"])
    df = df.withColumns({"yearly_value": F.col("_all") * 365 / F.greatest("_tenure", F.lit(365)),
                         "active": F.exp(-F.coalesce("_recency", "_tenure") / 180),
                         "first_year": F.least(F.col("_tenure") / 365, F.lit(1.0))})
    products = {f"active_{c}": F.col("active") * F.col(c) for c in ("year_value", "yearly_value", "first_year")}
    return df.withColumns(products).select("shopper_id", *VALUE_FEATURES)


def customer_value_forecast(lines: DataFrame, shoppers: DataFrame, as_of) -> DataFrame:
    """Revenue expected from each shopper signed up by ``as_of`` over the 365 days after it.

    A linear model learns from the year before how spending so far leads to the spending of the next 365
    days. ``lines`` are repaired sales. Without shoppers from more than a year ago there is nothing to
    learn from, and everyone is expected to spend as in the last 365 days.
    """
    day = as_date(as_of)
    now = value_as_of(lines, shoppers, day)
    spent = now.select("shopper_id", F.col("year_value").alias("label"))
    past = value_as_of(lines, shoppers, F.date_sub(day, 365)).join(spent, "shopper_id")
    if past.isEmpty():
        return now.select("shopper_id", F.greatest("year_value", F.lit(0.0)).alias("expected_value"))
    features = VectorAssembler(inputCols=VALUE_FEATURES, outputCol="features")
    model = _fitted(LinearRegression(solver="normal", regParam=1e-6), features.transform(past))
    return model.transform(features.transform(now)).select(
        "shopper_id", F.greatest("prediction", F.lit(0.0)).alias("expected_value"))


def segment_features(lines: DataFrame, shoppers: DataFrame, products: DataFrame, end) -> DataFrame:
    """Purchase rhythm, basket shape and tenure per shopper with at least one purchase by ``end``."""
    end = as_date(end)
    cats = lookup(products.select("product_id", F.col("category").alias("_cat")))
    df = lines.where(F.col("invoice_date") <= end).join(cats, "product_id", "left")
    per = df.groupBy("customer_id").agg(
        F.min("invoice_date").alias("_first"), F.max("invoice_date").alias("_last"),
        F.count_distinct("invoice_id").alias("_inv"), F.count(F.lit(1)).alias("_lines"),
        F.sum((F.col("_cat") == "REFILL").cast("int")).alias("_refills"),
        F.sum((F.col("_cat") == "DEVICE").cast("int")).alias("device_lines"))
    members = shoppers.select(F.col("shopper_id").alias("customer_id"), "signup_date")
    out = per.join(members, "customer_id", "left")
    start = F.coalesce(F.col("signup_date"), F.col("_first"))
    span = F.datediff(F.col("_last"), F.col("_first")).cast("double")
    return out.select(
        F.col("customer_id").alias("shopper_id"),
        F.when(F.col("_inv") > 1, span / (F.col("_inv") - 1)).otherwise(F.datediff(end, start).cast("double"))
        .alias("days_between_invoices"),
        (F.col("_lines") / F.col("_inv")).alias("lines_per_invoice"),
        (F.coalesce(F.col("_refills"), F.lit(0)) / F.col("_lines")).alias("refill_share"),
        F.coalesce(F.col("device_lines"), F.lit(0)).cast("double").alias("device_lines"),
        F.datediff(end, start).cast("double").alias("tenure_days"),
        F.datediff(end, F.col("_last")).cast("double").alias("recency_days"))


def customer_segments(lines: DataFrame, shoppers: DataFrame, products: DataFrame, end, seed: int,
                      k: int = 5) -> DataFrame:
    """Cluster buying shoppers into ``k`` behaviour segments; shoppers who never bought form segment -1.

    Features are standardised before k-means, so days and shares weigh alike.
    The output has the features, the segment and the distance to its centre
    in standard units.
    """
    feats = segment_features(lines, shoppers, products, end)
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_z", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_z", predictionCol="segment", k=k, seed=seed, maxIter=30)
    model = _fitted(Pipeline(stages=[assembler, scaler, kmeans]), feats)
    centers = model.stages[-1].clusterCenters()
    spark = lines.sparkSession
    center_rows = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                        "segment int, _center array<double>")
    z = vector_to_array(F.col("_z"))
    scored = model.transform(feats).join(F.broadcast(center_rows), "segment")
    dist = F.sqrt(F.aggregate(F.zip_with(z, F.col("_center"), lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))
    buyers = scored.select("shopper_id", *SEGMENT_FEATURES, F.col("segment").cast("int"),
                           dist.alias("distance"))
    never = shoppers.select("shopper_id").join(feats.select("shopper_id"), "shopper_id", "left_anti") \
        .select("shopper_id", *[F.lit(None).cast("double").alias(c) for c in SEGMENT_FEATURES],
                F.lit(-1).alias("segment"), F.lit(None).cast("double").alias("distance"))
    return buyers.unionByName(never)
