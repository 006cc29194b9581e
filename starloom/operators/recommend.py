"""Product recommendations from what similar customers have bought.

Customers are clustered by the products they bought.  Each cluster ranks all products by how many
of its customers bought them, with the whole customer base as a prior, and a customer gets the
best ones not bought yet.  Someone with n products finds ten others among the first n + 10 of the
ranking, so the lists grow with the purchases and not with customers times products.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.workspace import stage_parquet

#: Buckets that products are hashed into for comparing customers; rankings use the products themselves.
FEATURES = 512
#: Weight of the whole customer base in a cluster's ranking, in customers.
PRIOR = 50.0


def customer_clusters(bought: DataFrame, clusters: int, seed: int = 7) -> DataFrame:
    """(customer_id, cluster) by k-means over the products of (customer_id, stock_code).

    There are fewer clusters if fewer customers differ.
    """
    products = bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("stock_code")).alias("products"))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="products", outputCol="counts", numFeatures=FEATURES, binary=True),
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ])
    products = stage_parquet(products, "customer-products")
    points = stage_parquet(pipeline.fit(products).transform(products).select("customer_id", "features"), "customer-features")
    different = points.select(vector_to_array("features").alias("point")).distinct().limit(clusters).count()
    if different < 2:
        return points.select("customer_id", F.lit(0).alias("cluster"))
    kmeans = KMeans(k=different, seed=seed, maxIter=10, featuresCol="features", predictionCol="cluster")
    return kmeans.fit(points).transform(points).select("customer_id", "cluster")


def recommend_products(purchases: DataFrame, most: int = 10, clusters: int = 12) -> DataFrame:
    """(customer_id, rank, stock_code): up to ``most`` products for each customer of ``purchases``.

    Only products in (customer_id, stock_code) are suggested, and none that the customer has.
    Repeated purchases count once.  Ties go to the product with more buyers, then to the smaller code.
    """
    bought = stage_parquet(purchases.select("customer_id", "stock_code").dropna().distinct(), "bought-products")
    if bought.isEmpty():
        return bought.select("customer_id", F.lit(1).alias("rank"), "stock_code")
    members = stage_parquet(customer_clusters(bought, clusters), "customer-clusters")
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))
    overall = bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers"))
    own = bought.join(members, "customer_id").groupBy("cluster", "stock_code").agg(F.count(F.lit(1)).alias("own"))
    # one row for each cluster and product
    listed = overall.withColumn("cluster", F.explode(F.sequence(F.lit(0), F.lit(clusters - 1)))).join(sizes, "cluster")
    share = F.col("buyers") / members.count()
    liking = (F.coalesce("own", F.lit(0)) + PRIOR * share) / (F.col("customers") + PRIOR)
    order = Window.partitionBy("cluster").orderBy(F.desc("liking"), F.desc("buyers"), "stock_code")
    ranked = listed.join(own, ["cluster", "stock_code"], "left").withColumn("liking", liking).select(
        "cluster", "stock_code", F.row_number().over(order).alias("place"))
    ranked = stage_parquet(ranked, "ranked-products")

    has = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("has")).join(members, "customer_id")
    places = has.select("customer_id", "cluster", F.explode(F.sequence(F.lit(1), F.col("has").cast("int") + most)).alias("place"))
    open_places = places.join(ranked, ["cluster", "place"]).join(bought, ["customer_id", "stock_code"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy("place")
    return open_places.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most).select("customer_id", "rank", "stock_code")
