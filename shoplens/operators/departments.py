"""Departments of categories that have no code.

Category analyses leave out every category without a code. What is known of those
is how their products are priced and how shoppers treat them, and both differ
between departments. A random forest learns this from the categories with a code,
whose department is the first part of it.

How far to trust the result is measured, not assumed: each coded category is also
predicted by a model that hasn't seen it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import count_step
from shoplens.runtime import new_run_dir
from shoplens.schema import CART, PURCHASE, VIEW

FEATURES = ["price", "price_spread", "cheapest", "dearest", "carts_per_view", "purchases_per_view"]
FOLDS = 5
TREES = 60


def category_features(ev: DataFrame, products: DataFrame) -> DataFrame:
    """A row per category of the catalog or the log: its ``department`` (NULL without
    a code), ``events`` and what the model learns from. Prices are logarithmic."""
    price = F.log1p(F.col("list_price").cast("double"))
    priced = products.groupBy("category_id").agg(
        F.min("category_code").alias("listed_code"),
        F.avg(price).alias("price"),
        F.coalesce(F.stddev_pop(price), F.lit(0.0)).alias("price_spread"),
        F.min(price).alias("cheapest"),
        F.max(price).alias("dearest"),
    )
    steps = ev.groupBy("category_id").agg(
        F.min("category_code").alias("logged_code"), F.count("*").alias("events"), *[count_step(step).alias(step) for step in (VIEW, CART, PURCHASE)]
    )
    joined = priced.join(steps, "category_id", "full")
    code = F.coalesce("listed_code", "logged_code")
    return joined.select(
        "category_id",
        F.split(code, r"\.")[0].alias("department"),
        F.coalesce("events", F.lit(0)).alias("events"),
        *FEATURES[:4],
        (F.col(CART) / (F.col(VIEW) + 1)).alias("carts_per_view"),
        (F.col(PURCHASE) / (F.col(VIEW) + 1)).alias("purchases_per_view"),
    ).fillna(0.0, FEATURES)


def _predicted(learned: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted`` and ``probability``."""
    labels = StringIndexer(inputCol="department", outputCol="label", stringOrderType="alphabetAsc").fit(learned)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=TREES, maxDepth=6, seed=7, probabilityCol="probabilities")
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(labels.transform(learned))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels).transform(model.transform(rows))
    return named.select(*rows.columns, "predicted", F.array_max(vector_to_array("probabilities")).alias("probability"))


def infer_missing_departments(ev: DataFrame, products: DataFrame) -> DataFrame:
    """One row per category without a code: ``department`` (the likeliest),
    ``probability``, ``events`` (its rows in the log), and how often such
    predictions were right for categories the model hadn't seen (``accuracy``),
    beside always naming the largest department (``largest_accuracy``).

    Empty if fewer than two departments are known.
    """
    spark = ev.sparkSession
    path = new_run_dir(spark, "category-features")
    category_features(ev, products).write.parquet(path)  # a row per category, read by every fit
    rows = spark.read.parquet(path).withColumn("fold", F.pmod(F.xxhash64("category_id"), F.lit(FOLDS)))
    coded, missing = rows.where("department IS NOT NULL"), rows.where("department IS NULL")

    sizes = [r[0] for r in coded.groupBy("department").count().orderBy(F.desc("count"), "department").collect()]
    if len(sizes) < 2:
        return missing.limit(0).selectExpr("category_id", "department", "0D AS probability", "events", "0D AS accuracy", "0D AS largest_accuracy")
    right = total = largest = 0
    for fold in range(FOLDS):
        learned, held_out = coded.where(F.col("fold") != fold), coded.where(F.col("fold") == fold)
        if learned.isEmpty() or held_out.isEmpty():
            continue
        hits = _predicted(learned, held_out).agg(F.count_if(F.col("predicted") == F.col("department")), F.count("*"), F.count_if(F.col("department") == sizes[0])).first()
        right, total, largest = right + hits[0], total + hits[1], largest + hits[2]
    found = _predicted(coded, missing)
    return found.select(
        "category_id",
        F.col("predicted").alias("department"),
        "probability",
        "events",
        F.lit(right / max(total, 1)).alias("accuracy"),
        F.lit(largest / max(total, 1)).alias("largest_accuracy"),
    )
