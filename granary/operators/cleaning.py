"""Cleaning raw video crawl lines and typing them.

A raw line holds nine tab-separated fields (video id, uploader, age, categories,
length, views, rate, ratings, comments) followed by zero or more related video
ids, one per field. The cleaner

* drops trailing tabs, then rejects lines with fewer than nine fields,
* removes every U+0020 space from the categories field (``People & Vlogs``
  becomes ``People&Vlogs``, so ``&`` alone separates categories), and
* joins the related ids with ``&`` into one tenth field, keeping empty middle
  items (``r1``, empty, ``r3`` gives ``r1&&r3``).

All of it is column expressions in one narrow stage: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_FIELDS = 9

# Typed video columns, in table order, with the Spark type of each.
VIDEO_SCHEMA = [
    ("video_id", "string"),
    ("uploader", "string"),
    ("age", "int"),
    ("categories", "array<string>"),
    ("length", "int"),
    ("views", "bigint"),
    ("rate", "float"),
    ("ratings", "bigint"),
    ("comments", "bigint"),
    ("related_ids", "array<string>"),
]
VIDEO_COLUMNS = [name for name, _ in VIDEO_SCHEMA]


def raw_fields(line: Column) -> Column:
    """The tab-separated fields of a line after trailing tabs are dropped."""
    return F.split(F.rtrim(line, F.lit("\t")), "\t", -1)


def is_complete(fields: Column) -> Column:
    """Whether a line has at least nine fields; a NULL line is not complete."""
    return F.coalesce(F.size(fields) >= F.lit(MIN_FIELDS), F.lit(False))


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, F.lit(i))


def _no_spaces(text: Column) -> Column:
    """Remove every U+0020 space (other white space is kept)."""
    return F.replace(text, F.lit(" "), F.lit(""))


def clean_line(fields: Column) -> Column:
    """The cleaned text of a complete line, from its raw fields."""
    head = F.concat_ws(
        "\t",
        *[_no_spaces(_field(fields, i)) if i == 3 else _field(fields, i) for i in range(MIN_FIELDS)],
    )
    n = F.size(fields)
    tail = F.array_join(F.slice(fields, MIN_FIELDS + 1, n - MIN_FIELDS), "&")
    return F.when(n > MIN_FIELDS, F.concat(head, F.lit("\t"), tail)).otherwise(head)


def clean_lines(raw: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Kept lines only, cleaned; columns ``keep`` (default ``crawl_day``) ride along."""
    keep = ["crawl_day"] if keep is None else keep
    f = raw_fields(F.col(line_col))
    return raw.where(is_complete(f)).select(*keep, clean_line(f).alias("line"))


def quality_counts(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: how many lines the cleaner keeps and how many it rejects."""
    ok = is_complete(raw_fields(F.col(line_col)))
    return raw.agg(
        F.count_if(ok).cast("bigint").alias("kept"),
        F.count_if(~ok).cast("bigint").alias("rejected"),
    )


def observe_quality(raw: DataFrame, name: str, line_col: str = "line"):
    """Attach kept/rejected counters to a plan; they fill in when it runs.

    Returns ``(observed_df, observation)``; read ``observation.get`` after an
    action. This mirrors job counters without a separate pass over the data.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    ok = is_complete(raw_fields(F.col(line_col)))
    return raw.observe(obs, F.count_if(ok).alias("kept"), F.count_if(~ok).alias("rejected")), obs


def typed_from_fields(fields: Column) -> list[Column]:
    """Typed video columns from the raw fields of a complete line.

    Malformed numbers become NULL. Related ids are fields ten onward, or NULL
    when the line has no tenth field.
    """
    n = F.size(fields)
    cats = F.split(_no_spaces(_field(fields, 3)), "&", -1)
    related = F.when(n > MIN_FIELDS, F.slice(fields, MIN_FIELDS + 1, n - MIN_FIELDS))
    return [
        _field(fields, 0).alias("video_id"),
        _field(fields, 1).alias("uploader"),
        _field(fields, 2).try_cast("int").alias("age"),
        cats.alias("categories"),
        _field(fields, 4).try_cast("int").alias("length"),
        _field(fields, 5).try_cast("bigint").alias("views"),
        _field(fields, 6).try_cast("float").alias("rate"),
        _field(fields, 7).try_cast("bigint").alias("ratings"),
        _field(fields, 8).try_cast("bigint").alias("comments"),
        related.cast("array<string>").alias("related_ids"),
    ]


def parse_videos(raw: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Typed videos straight from raw crawl lines: one row per complete line."""
    keep = keep or []
    f = raw_fields(F.col(line_col))
    return raw.where(is_complete(f)).select(*keep, *typed_from_fields(f))


def parse_cleaned(cleaned: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Typed videos from cleaned lines (nine fields, optional ``&``-joined tenth)."""
    keep = keep or []
    f = F.split(F.col(line_col), "\t", -1)
    n = F.size(f)
    typed = typed_from_fields(f)
    related = F.when(n > MIN_FIELDS, F.split(_field(f, MIN_FIELDS), "&", -1)).alias("related_ids")
    return cleaned.select(*keep, *typed[:-1], related)
