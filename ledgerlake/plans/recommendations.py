"""Product recommendations: popular titles, raised by what buyers of a title bought next.

The learned part is how often each title followed another as a customer's next new
title, compared with what both titles' numbers would give by chance.  A customer
with many purchases counts once per title, never once per pair.  Few observations
say little, so that factor is drawn towards 1; how strongly is fitted to the
purchases, by how much more the counts vary than chance would have them.

A customer's ranking starts from the title that was new to them last.  Candidates
are the titles that followed it and popular ones, as many of each as the customer
has bought plus the number wanted, so there are always enough not bought yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import global_positions
from ..session import checkpointed
from .gold import Star


def first_purchases(star: Star) -> DataFrame:
    """(customer_id, product, date): when each customer bought each title first; undated sales come last."""
    sales = star.fact_sales.where("customer_id is not null and product_id is not null").select("customer_id", "product_id", "date").distinct()
    titles = star.dim_products.where("title is not null").select("product_id", F.col("title").alias("product")).distinct()
    return sales.join(titles, "product_id").groupBy("customer_id", "product").agg(F.min("date").alias("date"))


def _strength(followers: DataFrame, steps: float) -> float:
    """How many expected observations weigh as much as the assumption that titles follow each other by chance."""
    row = followers.agg(F.sum(F.col("times") * (F.col("times") - 2 * F.col("expected"))).alias("squares")).first()
    square = lambda title, count: followers.select(title, count).distinct().agg(F.sum(F.col(count) ** 2)).first()[0] or 0.0
    chance = square("product", "followed") * square("next", "follows") / max(steps, 1.0) ** 2
    beyond = (row["squares"] or 0.0) + chance - steps
    return chance / beyond if beyond > 0 else 1e9


def recommend(star: Star, wanted: int = 5) -> DataFrame:
    """The ``wanted`` titles that each buying customer is likeliest to buy next among those they never bought.

    Customers with no known number and products without a title take no part.
    There are fewer rows only where fewer such titles were ever sold.
    """
    bought = checkpointed(star.with_members(first_purchases(star)))
    # Titles new on one day come in an order that differs between customers but not between runs.
    order = Window.partitionBy("customer_id").orderBy(F.col("date").asc_nulls_last(), F.xxhash64("customer_id", "product"), "product")
    steps = checkpointed(bought.select("customer_id", "members", "product", F.lead("product").over(order).alias("next"), F.row_number().over(order).alias("number")))

    buyers = bought.groupBy("product").agg(F.sum("members").alias("buyers"))
    popular = checkpointed(global_positions(buyers, [F.desc("buyers"), F.col("product")], "popular_rank"))

    counts = steps.where("next is not null").groupBy("product", "next").agg(F.sum("members").alias("times"))
    followed = checkpointed(counts.groupBy("product").agg(F.sum("times").cast("double").alias("followed")))
    total = followed.agg(F.sum("followed")).first()[0] or 0.0
    follows = counts.groupBy("next").agg((F.sum("times") / F.lit(max(total, 1.0))).alias("part"), F.sum("times").cast("double").alias("follows"))
    popular = checkpointed(popular.join(follows.withColumnRenamed("next", "product"), "product", "left").fillna(0.0, ["part", "follows"]))
    followers = checkpointed(
        counts.join(followed, "product").join(popular.withColumnsRenamed({"product": "next"}), "next")
        .withColumn("expected", F.col("followed") * F.col("part"))
    )
    strength = F.lit(_strength(followers, total))
    factor = (F.col("times") + strength) / (F.col("expected") + strength)
    by_title = Window.partitionBy("product").orderBy(F.desc("score"), "next")
    followers = followers.withColumn("score", F.col("buyers") * factor).withColumn("place", F.row_number().over(by_title))

    last = Window.partitionBy("customer_id")
    latest = steps.withColumn("bought", F.max("number").over(last)).where("number = bought").select("customer_id", F.col("product").alias("latest"), "bought")
    # Each customer needs the first places of both lists only, as many as they bought and five more.
    places = checkpointed(latest.join(followed.toDF("latest", "followed"), "latest", "left").select(
        "customer_id", "latest", F.coalesce("followed", F.lit(0.0)).alias("followed"),
        F.explode(F.sequence(F.lit(1), (F.col("bought") + wanted).cast("int"))).alias("place"),
    ))
    after = places.join(followers.select(F.col("product").alias("latest"), "place", F.col("next").alias("product"), "score"), ["latest", "place"])
    general = places.join(popular.select(F.col("popular_rank").alias("place"), "product", "buyers", "part"), "place").select(
        "customer_id", "product", (F.col("buyers") * strength / (F.col("followed") * F.col("part") + strength)).alias("score")
    )
    # Of a title on both lists the higher score is right: the other one is that of titles that never followed.
    candidates = after.select("customer_id", "product", "score").unionByName(general).groupBy("customer_id", "product").agg(F.max("score").alias("score"))
    new = candidates.join(bought.select("customer_id", "product"), ["customer_id", "product"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product")
    ranked = new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)
    return star.for_each_customer(ranked.select("customer_id", "rank", "product", "score"))
