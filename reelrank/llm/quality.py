"""Quality rules: length and repetition limits, then a likelihood ratio against trusted text.

One multinomial over hashed words and word pairs is fitted to trusted
documents, one to the whole corpus; a document's score is the mean log ratio of
its n-grams, and every document at or above a fixed threshold is kept.  Every
word and pair counts; the number of hash buckets is fixed, so the model is as
large for a huge corpus as for a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import bind, broadcast_small, materialize, whole_row, word_count, words

MIN_SCORE = -0.1
PRIOR = 16
UNIT = 10**9
BUCKETS = 1 << 20
TRUSTED_IDS = 1 << 22
MIN_WORDS = 50
PLACE_BITS = 24
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"


def followed(hashes: Column, other: Column, step: int) -> Column:
    """Combine each hash with the one of ``other`` that lies ``step`` places further on, if any."""
    return F.zip_with(hashes, F.slice(other, step + 1, F.greatest(F.size(other), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def _repeated_places(windows: Column) -> Column:
    """Places of windows that may have an equal one: sorted by their upper hash bits, neighbours agree.

    In a text with more windows than ``PLACE_BITS`` can number, these are all places.
    """
    packed = F.sort_array(F.transform(windows, lambda h, i: F.shiftleft(h, PLACE_BITS).bitwiseOR(i.cast("long"))))
    agreeing = bind(
        packed,
        lambda s: F.flatten(
            F.array_compact(
                F.zip_with(s, F.slice(s, 2, F.greatest(F.size(s), F.lit(1))), lambda a, b: F.when(F.shiftrightunsigned(a.bitwiseXOR(b), PLACE_BITS) == 0, F.array(a, b)))
            )
        ),
    )
    own = F.transform(agreeing, lambda p: p.bitwiseAND((1 << PLACE_BITS) - 1).cast("int"))
    return F.when(F.size(windows) <= 1 << PLACE_BITS, own).otherwise(F.sequence(F.lit(0), F.size(windows) - 1))


def _covered(windows: Column, places: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""
    placed = F.array_sort(F.transform(F.array_distinct(places), lambda i: F.struct(F.get(windows, i).alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        found = F.transform(s, lambda x, i: F.when((x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]), x["i"]))
        return F.array_sort(F.array_compact(found))

    def union_length(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return bind(bind(placed, repeated), union_length)


def _grams(texts: DataFrame, *keep: str) -> DataFrame:
    """Every word of ``text`` and every pair of words, hashed to a bucket, one row each: (keep, gram)."""
    split = texts.select(*keep, words(F.col("text")).alias("w"))
    following = F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))).alias("b")
    pairs = split.select(*keep, F.inline(F.arrays_zip(F.col("w").alias("a"), following)))
    hashes = pairs.select(*keep, F.xxhash64("a").alias("word"), F.when(F.col("b").isNotNull(), F.xxhash64(F.xxhash64("a"), F.xxhash64("b"))).alias("pair"))
    grams = hashes.select(*keep, F.explode(F.array("word", "pair")).alias("gram")).where("gram IS NOT NULL")
    return grams.select(*keep, F.col("gram").bitwiseAND(BUCKETS - 1).alias("gram"))


def gram_weights(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Log ratio of trusted to corpus frequency of every n-gram bucket: (gram, weight).

    All words and pairs of the corpus are counted.  The counts are scaled to
    the amount of trusted text and ``PRIOR`` occurrences are added to both, so
    rare n-grams have a ratio near 0.  Ratios are whole multiples of 1 /
    ``UNIT``, so that their sums do not depend on the order.
    """
    trusted = broadcast_small(materialize(trusted_ids.select(F.col("doc_id").alias("_trusted")).distinct()), TRUSTED_IDS)
    marked = docs.select("doc_id", "text").join(trusted, F.col("doc_id") == F.col("_trusted"), "left")
    marked = marked.select(F.col("_trusted").isNotNull().cast("long").alias("t"), "text")
    counts = materialize(_grams(marked, "t").groupBy("gram").agg(F.sum("t").alias("t"), F.count("*").alias("n")))
    of_trusted, of_all = counts.agg(F.sum("t"), F.sum("n")).first()
    share = (of_trusted or 0) / max(of_all or 0, 1)
    return counts.select("gram", F.round(F.log((F.col("t") + PRIOR) / (F.col("n") * share + PRIOR)) * UNIT).cast("long").alias("weight"))


def text_scores(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The mean log ratio of each different text's words and pairs: (_text, _score), by the text's hash.

    Texts without words are not listed; their score is 0.
    """
    weights = F.broadcast(gram_weights(docs, trusted_ids))  # one row a bucket at most
    texts = docs.select(F.xxhash64("text").alias("_text"), "text")
    sums = _grams(texts, "_text").join(weights, "gram").groupBy("_text").agg(F.sum("weight").alias("_sum"))
    # copies of a text add the same n-grams again, so the sum is shared among them
    sizes = texts.groupBy("_text").agg((2 * F.sum(word_count(F.col("text")))).alias("_n"))
    return broadcast_small(materialize(sums.join(sizes, "_text").select("_text", (F.col("_sum") / F.col("_n") / UNIT).alias("_score"))))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good."""
    return labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()


def quality_rules(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """All rows and columns of ``docs`` with their quality figures and the verdict ``kept``.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, score,
    base_failed and kept; columns of these names are replaced.  A null or
    empty text has no words, fails the base rules and scores 0.  Equal texts
    get equal verdicts.  Without trusted documents every score is 0, so only
    the base rules decide.  An empty table gives an empty result.
    """
    scores = text_scores(docs, trusted_documents(labels))
    text = F.coalesce(F.col("text"), F.lit(""))
    named = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept")
    h, two, three, lines, places = (F.col(f"_{x}") for x in ("words", "pairs", "windows", "lines", "places"))
    # each array is a column of its own, so that it is computed once for all that read it
    rated = docs.select(
        whole_row(docs, *named),
        F.xxhash64("text").alias("_text"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.transform(words(text), lambda w: F.xxhash64(w)).alias("_words"),
    )
    rated = rated.select("*", followed(h, h, 1).alias("_pairs"))
    rated = rated.select("*", followed(two, h, 2).alias("_windows"))
    repeats = F.size(F.array_distinct(three)) < F.size(three)  # most texts repeat no window and need no sorting
    rated = rated.select("*", F.when(repeats, _repeated_places(three)).otherwise(F.array().cast("array<int>")).alias("_places"))
    rated = rated.select(
        "*",
        F.size(h).cast("long").alias("n_words"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(F.size(places) == 0, 0).otherwise(_covered(three, places)).cast("long").alias("n_repeat_words"),
    )
    rated = rated.select("row", "_text", *(x for x in named if x in rated.columns)).join(scores, "_text", "left")
    rated = rated.withColumn("score", F.coalesce("_score", F.lit(0.0)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rated = rated.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= min_score))
    # a filter on the figures stays above the generator; pushed below it, the arrays would be computed anew for each use
    return rated.select("row", F.inline(F.array(F.struct(*named)))).select("row.*", *named)
