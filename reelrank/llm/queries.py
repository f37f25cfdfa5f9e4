"""Corpus jobs over the tables of a folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import language, line_dedup, mixing, near_duplicates, packing, quality, sharding, toxicity, vector_duplicates, vector_search, warc, whitening
from reelrank.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _part(parts: int):
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    rated = quality.quality_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def equal_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, shards of near equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, folder, "documents"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return placed.select("doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them."""
    path = f"{run_folder(spark, 'archives')}/warc"
    warc.write_archives(_table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1)
    records = warc.read_archives(spark, path).where("gap IS NULL")
    number = lambda name: F.when(page(name) != "", page(name)).cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out from learning."""
    docs, held = _table(spark, folder, "documents"), F.coalesce(_part(4) == 2, F.lit(False))
    learned = docs.where(~held)
    model = language.fit_language_model(learned.select("text"), learned)
    return language.identify_languages(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines lost by every document and a checksum of what is left."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from learning."""
    docs, held = _table(spark, folder, "documents"), F.coalesce(_part(5) == 0, F.lit(False))
    models = toxicity.fit_toxicity(toxicity.labelled_texts(docs, _table(spark, folder, "labels").where(~held)))
    return toxicity.score_toxicity(docs, models).select("doc_id", held.alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mixture takes of every document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = vector_search.whole_vectors(_table(spark, folder, "embeddings"))
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Length bucket, batch and slot of every document."""
    return packing.pack_batches(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every vector; a deviation that no long holds is null."""
    white = whitening.whiten(_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near duplicates and component of every vector."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, folder, "embeddings"))
