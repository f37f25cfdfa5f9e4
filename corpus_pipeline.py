"""From raw documents to training batches, one stage after another.

Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.line_dedup import drop_repeated_lines
from reelrank.llm.mixing import take_mixture
from reelrank.llm.near_duplicates import keep_one_of_each
from reelrank.llm.packing import pack_batches
from reelrank.llm.quality import quality_rules
from reelrank.session import run_folder


def _folded(docs: DataFrame) -> DataFrame:
    """Documents with all columns but id and text in one, so that a stage's own columns replace none of them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))


def _unfolded(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*(F.col(c if c in ("doc_id", "text") else f"others.`{c}`").alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null, empty and very short texts don't."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return _unfolded(quality_rules(_folded(docs), labels).where("kept"), docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many others repeat; those left without words go."""
    cut = _unfolded(drop_repeated_lines(_folded(docs)).where(F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in the proportions of their target weights; small sources repeat."""
    return take_mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Padded batches with little padding, with the text of every place in them; repeated documents have a place each."""
    return pack_batches(docs, carry=("text",))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage{i}")
        docs = spark.read.parquet(f"{folder}/stage{i}")
    return docs
