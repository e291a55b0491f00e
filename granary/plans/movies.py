"""Movie genre queries: exploding comma lists, regrouping them in order, a user table function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.user import SplitList
from granary.operators.reshape import explode_with_position, regroup_in_order
from granary.plans.registry import query
from granary.session import unique_name
from granary.sources.tables import read_table


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_genres").select("movie", "genres")


@query
def movie_genre_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie and comma-separated genre item, items kept as written."""
    movies = load_movies(spark, data_dir)
    items = F.split(F.col("genres"), ",", -1)
    return explode_with_position(movies, ["movie"], items, pos="pos", value="genre")


@query
def movie_genre_regroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each genre list and rebuild it in its original order."""
    exploded = movie_genre_explode(spark, data_dir)
    return regroup_in_order(exploded, ["movie"], "pos", "genre", ",", "genres_again")


@query
def movie_user_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user table function applied beside each movie: trimmed, non-empty genres."""
    movies = load_movies(spark, data_dir)
    name = unique_name("split_list")
    spark.udtf.register(name, SplitList)
    view = unique_name("movies")
    movies.createOrReplaceTempView(view)
    return spark.sql(f"SELECT m.movie, g.genre FROM {view} AS m, LATERAL {name}(m.genres) AS g")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

MOVIE_GENRE_EXPLODE_SQL = """
SELECT movie, CAST(generate_subscripts(g, 1) - 1 AS INTEGER) AS pos, unnest(g) AS genre
FROM (SELECT movie, string_split(genres, ',') AS g FROM movie_genres WHERE genres IS NOT NULL)"""

MOVIE_GENRE_REGROUP_SQL = "SELECT movie, genres AS genres_again FROM movie_genres WHERE genres IS NOT NULL"

MOVIE_USER_GENERATOR_SQL = r"""
SELECT movie, genre FROM (
  SELECT movie, trim(unnest(string_split(genres, ',')), E' \t\n\r\x0b\x0c') AS genre FROM movie_genres
) WHERE genre <> ''"""
