"""Rating files: ``movieId,userId,rate[,date][,more...]`` lines, item first.

The training file and the evaluation ("probe") file share one table of text
lines.  Parsing swaps the field order into (user, item), keeps repeated lines
as separate ratings and either fails on malformed lines or quarantines them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import field, finite_double, first_failure, int32, iso_date, parse_once, strip_ws


class MalformedInputError(ValueError):
    """Raised when strict parsing meets a line that does not parse."""


def _rating_columns(parts: Column) -> dict[str, Column]:
    n = F.size(parts)
    item_text, user_text, rating_text = field(parts, 0), field(parts, 1), field(parts, 2)
    item, user, rating = int32(item_text), int32(user_text), finite_double(rating_text)
    reason = first_failure(
        [
            ("fields", n < 3),
            ("user", user.isNull()),
            ("item", item.isNull()),
            ("rating", rating.isNull()),
        ]
    )
    return {
        "user_id": user,
        "item_id": item,
        "rating": rating,
        "rated_on": iso_date(field(parts, 3)),
        "reason": reason,
    }


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL when valid)."""
    return parse_once(lines, ["line_id", "file", "line"], F.split(strip_ws(F.col("line")), ",", -1), _rating_columns)


def valid_ratings(lines: DataFrame) -> DataFrame:
    """Typed ratings ``(line_id, file, user_id, item_id, rating, rated_on)`` of the lines that parse."""
    return _typed(classify_rating_lines(lines))


def _typed(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select("line_id", "file", "user_id", "item_id", "rating", "rated_on")


def store_rating_lines(lines: DataFrame, path: str) -> DataFrame:
    """Parse every line once into the new folder ``path`` and return what is stored there.

    Malformed lines keep their text and ``reason``; valid ones (``reason``
    NULL) keep only their typed fields.
    """
    classified = classify_rating_lines(lines)
    text = F.when(F.col("reason").isNotNull(), F.col("line"))
    classified.withColumn("line", text).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


def parse_rating_lines(lines: DataFrame, store: str | None = None) -> DataFrame:
    """The valid ratings of ``lines``; no malformed line goes unnoticed.

    With a new folder ``store``, all parsed lines are kept there, malformed
    ones with their reasons (see :func:`store_rating_lines`).  Without one, a
    malformed line raises :class:`MalformedInputError`.
    """
    if store:
        return _typed(store_rating_lines(lines, store))
    bad = classify_rating_lines(lines).where(F.col("reason").isNotNull()).select("line_id", "reason").limit(1).collect()
    if bad:
        raise MalformedInputError(f"malformed rating line {bad[0]['line_id']}: {bad[0]['reason']}")
    return valid_ratings(lines)


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with the first failing check as ``reason``."""
    return (
        classify_rating_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file", "line", "reason")
    )


def training_and_probe(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed ratings into the training file and the evaluation file."""
    train = ratings.where(F.col("file") == "train")
    probe = ratings.where(F.col("file") == "probe")
    return train, probe
