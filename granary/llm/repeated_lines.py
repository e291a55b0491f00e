"""Drop lines that recur across documents: menus, notices, signatures and other boilerplate.

Lines are exploded with their positions, normalised and hashed; a line whose hash occurs
in enough distinct documents stays only in the document of the smallest id, and the rest
of each text is put together again by position. Only hashes and positions are shuffled
for the counting; each text moves once.

Normalising strips ASCII white space at both ends and lower-cases A-Z. Hashes have 128
bits. Lines shorter than ``min_chars`` code points after that always stay.

Results for odd rows: a null or empty text is one empty line; a row without id keeps all
its lines and doesn't count as a document; rows with the same id are one document, so
repeated rows don't drop each other's lines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CHARS = 10
MIN_DOCUMENTS = 2


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def normalise(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), ascii_uppercase, ascii_lowercase)


def dropped_lines(documents: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per id that loses lines: ``id`` and the ``positions`` of those lines."""
    lines = documents.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.posexplode(split_lines(F.col(text))).alias("position", "line"))
    lines = lines.select("id", "position", normalise(F.col("line")).alias("line")).where(F.char_length("line") >= min_chars)
    hashed = lines.select("id", "position", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))

    counts = hashed.groupBy("a", "b").agg(F.count_distinct("id").alias("n"), F.min("id").alias("keeper"))
    # The two hashes as one key: Spark then deals both sides of the join anew and can split a frequent line.
    key = F.col("a").bitwiseXOR(F.col("b")).alias("key")
    common = counts.where(F.col("n") >= min_documents).select(key, F.col("a").alias("common_a"), "keeper")
    found = hashed.select("id", "position", "a", key).join(common, "key").where("a = common_a and id <> keeper")
    return found.groupBy("id").agg(F.collect_set("position").alias("positions"))


def drop_repeated_lines(documents: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Documents with ``n_lines``, ``n_dropped`` and ``kept_text`` in place of earlier columns so named."""
    dropped = dropped_lines(documents, id, text, min_chars, min_documents).select(F.col("id").alias("__id"), "positions").withColumnRenamed("positions", "__gone")
    found = documents.join(dropped, F.col(id) == F.col("__id"), "left")
    lines = split_lines(F.col(text))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
    return found.withColumns(
        {
            "n_lines": F.size(lines),
            "n_dropped": F.coalesce(F.array_size("__gone"), F.lit(0)),
            "kept_text": F.when(F.col("__gone").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(
                F.array_join(F.transform(kept, lambda i: lines[i]), "\n")
            ),
        }
    ).drop("__id", "__gone")
