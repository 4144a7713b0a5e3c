"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the number of times that the mix takes it.  The
rates meet constraints on words: each source gives its target, and words lie
in documents as long as in the corpus, though sources differ in length and the
weights favour some of them.  Among all such rates, those with the least
relative entropy to a constant rate per source are exponentials of a
document's length.  Newton's method solves the convex dual: each iteration sums
tilted lengths over all documents, in Spark, for all sources at once.

Rates are then rounded to whole copies: a document's hash decides on its last
copy, and one threshold per source brings the words taken next to the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.stored import slices, stored

#: Steps in which the threshold of a source is sought.
BINS = 4096


def with_words(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (the columns ``keep``), ``doc_id``, ``source`` and ``size``, the words of ``text`` (null: 0)."""
    whole = docs.select(F.struct(*keep).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    schema = T.StructType([whole.schema["row"], whole.schema["doc_id"], whole.schema["source"], T.StructField("size", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            # bytes.split() ends words at ASCII white space only
            sizes = [len(text.split()) if text else 0 for text in batch.column("text").cast(pa.binary()).to_pylist()]
            arrays = [batch.column("row"), batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "doc_id", "source", "size"])

    return whole.mapInArrow(count, schema)


def source_targets(sources: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``): shares of all words by weight.

    Weights are dealt in turn to the sources in code-point order, null last.  A
    target stops at ``most_repeats`` times its source; what is left over is
    shared again by weight.  So targets are ``level * weight``, cut at those
    limits, for the one level at which they add up to all words.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (number % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_repeats))
    # In order of the level at which they reach their limit: if all before a source are cut, this is the level.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    total = F.sum("source_size").over(every)
    leveled = limited.withColumn("level", (total - before) / after)
    fits = F.col("level") * F.col("weight") <= F.col("limit") * (1 + 1e-12)
    level = F.min(F.when(fits, F.struct(F.col("limit") / F.col("weight"), F.col("level").alias("level")))).over(every)["level"]
    return leveled.select("source", "source_size", "n_docs", F.least(F.col("limit"), level * F.col("weight")).alias("target"))


def _length(mean_size: float) -> str:
    """A document's length on a scale from -1 to 1, on which ``mean_size`` words are 0."""
    return f"(size - {mean_size!r}D) / (size + {mean_size!r}D)"


def balance(histogram: DataFrame, targets: DataFrame, most_repeats: int, tolerance: float = 1e-6, most_iterations: int = 30) -> tuple[DataFrame, str]:
    """``scale`` and ``tilt`` of each source with words, and the SQL expression of a document's rate by them.

    ``histogram`` counts the documents of each ``source`` and ``size``.  Sources are
    tilted less, the nearer their target is to the limit of ``most_repeats``, and
    the tilt stops where a rate could pass that limit.  So each source meets its
    target in any case, and the lengths are kept as far as the limit permits.
    """
    words, docs = targets.agg(F.sum("source_size"), F.sum("n_docs")).first()
    length = _length((words or 1) / (docs or 1))
    limit = math.log(most_repeats) / 2
    free = f"greatest(0, least(1, ln({most_repeats} * source_size / target) / {2 * limit!r}D))" if limit else "0"
    open_sources = targets.where("source_size > 0 and target > 0").selectExpr("source", "target", f"cast({free} as double) as leeway")
    joined = histogram.alias("h").join(open_sources.alias("s"), F.expr("h.source <=> s.source")).where("size > 0")
    lengths = stored(joined.selectExpr("s.*", "size * docs as words", f"{length} as length"), "mixing-lengths")

    def tilted(pull: float) -> DataFrame:
        mass = f"words * exp({pull!r}D * leeway * length)"
        moments = [F.expr(f"sum({mass} * {x})").alias(name) for name, x in (("m0", "1"), ("m1", "length"), ("m2", "length * length"))]
        return lengths.groupBy("source", "target", "leeway").agg(*moments, F.expr("sum(words * length)").alias("present"))

    pull = 0.0
    for _ in range(most_iterations):
        excess, slope = tilted(pull).selectExpr("sum(target * m1 / m0 - present)", "sum(target * leeway * (m2 / m0 - m1 * m1 / (m0 * m0)))").first()
        if not slope or slope < 1e-12 * words or abs(excess) < tolerance * words:
            break
        # Rounded, so that the order of the sums doesn't show in the rates.
        moved = round(min(limit, max(-limit, pull - excess / slope)), 9)
        if moved == pull:
            break
        pull = moved
    return tilted(pull).selectExpr("source", "target / m0 as scale", f"{pull!r}D * leeway as tilt"), f"scale * exp(tilt * {length})"


def mix_sources(docs: DataFrame, keep: list[str], weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """``row`` (the columns ``keep``), ``size``, ``source_size``, ``target`` and ``copies`` for every document.

    ``copies`` lies between 0 and ``most_repeats`` and depends on the documents
    alone, so reruns agree.  A null source is a source like others.  Documents
    without words are never taken.  Rows with the same ``doc_id`` are separate
    documents that are rounded alike.  An empty table gives an empty result.
    """
    sizes = stored(with_words(docs, ["doc_id"]).select("doc_id", "source", "size"), "document-sizes")
    histogram = stored(sizes.groupBy("source", "size").agg(F.count("*").alias("docs")), "size-histogram")
    totals = histogram.groupBy("source").agg(F.expr("sum(size * docs)").alias("source_size"), F.sum("docs").alias("n_docs"))
    targets = stored(source_targets(totals, weights, most_repeats), "source-targets")
    rates, rate_of_size = balance(histogram, targets, most_repeats)
    solved = stored(
        targets.alias("g").join(rates.alias("r"), F.expr("g.source <=> r.source"), "left").select("g.source", "source_size", "target", "scale", "tilt"),
        "mixing-rates",
    )

    rate = F.expr(f"least({float(most_repeats)}, {rate_of_size})")
    chance = F.expr("pmod(xxhash64(doc_id, 17), 1048576) / 1048576")
    # The higher, the sooner a document gets one copy more than its whole ones.
    rank = F.floor((F.col("rate") - F.floor("rate") - chance + 1) * (BINS // 2)).cast("int")

    def rated(table: DataFrame, settings: DataFrame) -> DataFrame:
        joined = table.alias("d").join(settings.alias("s"), F.expr("d.source <=> s.source"), "left")
        columns = [F.col(f"s.{c}") for c in settings.columns if c != "source"]
        return joined.select("d.*", *columns).withColumn("rate", rate).withColumn("rank", rank)

    steps = (
        rated(sizes, solved)
        .groupBy("source", "rank", "target")
        .agg(F.sum("size").alias("words"), F.expr("sum(size * floor(rate))").alias("whole"))
    )
    by_source = Window.partitionBy("source")
    from_top = by_source.orderBy(F.desc("rank"))
    none = F.sum("whole").over(by_source)
    taken = none + F.sum("words").over(from_top)
    # The step with the most words may be left out, so that no long document stands between the mix and its target.
    longest = F.max(F.struct("words", "rank")).over(from_top)
    choices = steps.where("rank is not null").withColumns({"taken": taken, "longest": longest, "miss_without": F.abs(F.col("target") - none)})
    best = F.least(
        F.expr("struct(abs(target - taken) as miss, rank, -1 as left_out)"),
        F.expr("struct(abs(target - taken + longest.words) as miss, rank, longest.rank as left_out)"),
    )
    thresholds = (
        choices.groupBy("source")
        .agg(F.min(best).alias("best"), F.min("miss_without").alias("without"))
        .select("source", F.when(F.col("without") <= F.col("best.miss"), BINS + 1).otherwise(F.col("best.rank")).alias("threshold"), "best.left_out")
    )
    settings = stored(solved.alias("s").join(thresholds.alias("t"), F.expr("s.source <=> t.source"), "left").select("s.*", "threshold", "left_out"), "source-settings")
    copies = F.least(F.lit(most_repeats), F.floor("rate") + F.expr("rank >= threshold and rank != left_out").cast("int"))
    return rated(with_words(docs, keep), settings).select(
        "row", "size", "source_size", "target",
        F.when((F.col("size") > 0) & F.col("rate").isNotNull(), copies).otherwise(0).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    taken = mix_sources(docs, docs.columns, weights, most_repeats).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
