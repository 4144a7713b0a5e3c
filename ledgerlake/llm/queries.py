"""The text operators, each applied to its whole table in a folder of corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    collocations,
    language_id,
    main_text,
    mixing,
    near_duplicates,
    packing,
    periodic_runs,
    quality_rules,
    repeated_text,
    sharding,
    token_counts,
    vector_search,
    web_archive,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2048 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), packing.default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "sequence_tokens", "step_group",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text counts and whether the quality rules keep it."""
    judged = quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ["doc_id"])
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that started earlier are removed."""
    left = repeated_text.without_repeats(_table(spark, folder, "documents"), ["doc_id"])
    return left.select(
        "row.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("left")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("left", 256).alias("kept_sha256"),
    )


def near_duplicates_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate class, links to other texts and exact copies."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, with its source's target."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), ["doc_id"])
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("row.doc_id", "size", "source_size", "target", taken, "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, in steps of 1/256 of a component."""
    usable = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    coded = _table(spark, folder, "embeddings").where(usable).selectExpr(
        "vec_id", "transform(embedding, x -> floor(256 * cast(x as double))) as vector", "vec_id % 50 = 0 as is_query"
    )
    return vector_search.highest_products(coded, 5)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract_main_text(_table(spark, folder, "pages"), ["page_id", "url"])
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as its record reads after a round trip through web archives."""
    records = web_archive.archived_pages(_table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, words and unigram tokens of every document."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), ["doc_id"], token_counts.default_vocabulary())
    return counted.select("row.doc_id", "n_bytes", "n_words", "n_tokens")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, folder, "documents").withColumn("held_out", held_out)
    tagger = language_id.learn_languages(docs.where("not held_out"))
    named = language_id.identify(docs, tagger, ["doc_id", "held_out"])
    return named.select("row.doc_id", "row.held_out", "lang_pred", "score")


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document: its periodic runs counted, the one with most periods, and checksums of all runs and of what stays."""
    found = periodic_runs.periodic_runs(docs, ["doc_id"])
    # Of runs with equally many periods the first stays: they come by start, then period.
    longer = "best is null or r.length * best.period > best.length * r.period"
    best = F.expr(f"aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (best, r) -> if({longer}, r, best))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", best).select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among eight with nearly equal numbers of bytes, and its place there."""
    docs = _table(spark, folder, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return sharding.place_in_shards(docs, ["doc_id", "text_crc32"], 8).select(
        "row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in the documents."""
    return collocations.collocations(_table(spark, folder, "documents"))
