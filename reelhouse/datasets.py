"""The twelve delivered datasets and how each one moves through the layers.

Each :class:`Dataset` records the delivered columns, how the dataset is laid
out when it arrives as files, the silver projection (renames, parsing,
dropped columns) and how a delivery is loaded into silver: an upsert on the
dataset's key plus ``file_date``, or a replacement of the delivery's
partition.  The bronze projection is the delivered columns a bronze table
keeps.  One generic loader drives all twelve specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import as_int32, full_name, strict_date

UPSERT = "upsert"
REPLACE_PARTITION = "replace_partition"

S = T.StringType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class FileLayout:
    """How a dataset arrives as files in ``<root>/<file_date>/<entry>``.

    ``entry`` is a file name or a folder of part files.  CSV files may carry
    a header and quoted multi-line fields; JSON is either one object per
    line or one document (an array) per file.
    """

    entry: str
    fmt: str  # "csv" or "json"
    header: bool = True
    multiline: bool = False


@dataclass(frozen=True)
class Dataset:
    name: str
    raw_table: str
    silver_table: str
    raw_schema: T.StructType
    layout: FileLayout
    silver: Callable[[DataFrame], list[Column]]
    silver_schema: T.StructType
    load: str
    keys: tuple[str, ...] = ()
    bronze_table: str = ""
    bronze: Callable[[DataFrame], list[Column]] = field(default=lambda df: [])
    bronze_schema: T.StructType = field(default_factory=T.StructType)

    @property
    def silver_name(self) -> str:
        """Name of the silver table as reported by audits."""
        return f"silver_{self.silver_table}"


def _cols(*pairs: tuple[str, str]) -> Callable[[DataFrame], list[Column]]:
    return lambda df: [F.col(src).alias(dst) for src, dst in pairs]


def _movie_silver(df: DataFrame) -> list[Column]:
    release = strict_date("releaseDate")
    return [
        F.col("movieId").alias("movie_id"),
        F.col("title"),
        as_int32("budget").alias("budget"),
        F.col("popularity"),
        release.alias("release_date"),
        F.col("revenue"),
        F.col("durationTime").alias("duration_time"),
        F.col("movieStatus").alias("movie_status"),
        F.col("tagline").alias("tag_line"),
        F.col("voteAverage").alias("vote_average"),
        F.col("voteCount").alias("vote_count"),
        F.year(release).alias("year_release_date"),
    ]


def _person_silver(df: DataFrame) -> list[Column]:
    return [
        F.col("personId").alias("person_id"),
        full_name("personName.forename", "personName.surname").alias("name"),
    ]


def _person_bronze(df: DataFrame) -> list[Column]:
    return [
        F.col("personId"),
        F.col("personName.forename").alias("forename"),
        F.col("personName.surname").alias("surname"),
    ]


MOVIE_TEXT = ("title", "budget", "homePage", "overview", "popularity", "yearReleaseDate",
              "releaseDate", "revenue", "durationTime", "movieStatus", "tagline",
              "voteAverage", "voteCount")

PERSON_NAME = T.StructType([T.StructField("forename", S), T.StructField("surname", S)])

DATASETS: dict[str, Dataset] = {
    d.name: d
    for d in [
        Dataset(
            name="movie", raw_table="raw_movie", silver_table="movies",
            raw_schema=_schema(("movieId", L), *[(c, S) for c in MOVIE_TEXT]),
            layout=FileLayout("movie.csv", "csv", header=True, multiline=True),
            silver=_movie_silver,
            silver_schema=_schema(
                ("movie_id", L), ("title", S), ("budget", T.IntegerType()), ("popularity", S),
                ("release_date", T.DateType()), ("revenue", S), ("duration_time", S),
                ("movie_status", S), ("tag_line", S), ("vote_average", S), ("vote_count", S),
                ("year_release_date", T.IntegerType())),
            load=UPSERT, keys=("movie_id",),
            bronze_table="movies",
            bronze=_cols(*[(c, c) for c in ("movieId",) + MOVIE_TEXT if c != "yearReleaseDate"]),
            bronze_schema=_schema(("movieId", L), *[(c, S) for c in MOVIE_TEXT if c != "yearReleaseDate"]),
        ),
        Dataset(
            name="language", raw_table="raw_language", silver_table="languages",
            raw_schema=_schema(("languageId", L), ("languageCode", S), ("languageName", S)),
            layout=FileLayout("language.csv", "csv", header=True),
            silver=_cols(("languageId", "language_id"), ("languageName", "language_name")),
            silver_schema=_schema(("language_id", L), ("language_name", S)),
            load=REPLACE_PARTITION,
            bronze_table="language",
            bronze=_cols(("languageId", "languageId"), ("languageName", "languageName")),
            bronze_schema=_schema(("languageId", L), ("languageName", S)),
        ),
        Dataset(
            name="genre", raw_table="raw_genre", silver_table="genre",
            raw_schema=_schema(("genreId", L), ("genreName", S)),
            layout=FileLayout("genre.csv", "csv", header=True),
            silver=_cols(("genreId", "genre_id"), ("genreName", "genre_name")),
            silver_schema=_schema(("genre_id", L), ("genre_name", S)),
            load=REPLACE_PARTITION,
            bronze_table="genre",
            bronze=_cols(("genreId", "genreId"), ("genreName", "genreName")),
            bronze_schema=_schema(("genreId", L), ("genreName", S)),
        ),
        Dataset(
            name="country", raw_table="raw_country", silver_table="country",
            raw_schema=_schema(("countryId", L), ("countryIsoCode", S), ("countryName", S)),
            layout=FileLayout("country.json", "json"),
            silver=_cols(("countryId", "country_id"), ("countryName", "country_name")),
            silver_schema=_schema(("country_id", L), ("country_name", S)),
            load=UPSERT, keys=("country_id",),
            bronze_table="countries",
            bronze=_cols(("countryId", "countryId"), ("countryIsoCode", "countryIsoCode"),
                         ("countryName", "countryName")),
            bronze_schema=_schema(("countryId", L), ("countryIsoCode", S), ("countryName", S)),
        ),
        Dataset(
            name="person", raw_table="raw_person", silver_table="person",
            raw_schema=_schema(("personId", L), ("personName", PERSON_NAME)),
            layout=FileLayout("person.json", "json"),
            silver=_person_silver,
            silver_schema=_schema(("person_id", L), ("name", S)),
            load=UPSERT, keys=("person_id",),
            bronze_table="person",
            bronze=_person_bronze,
            bronze_schema=_schema(("personId", L), ("forename", S), ("surname", S)),
        ),
        Dataset(
            name="movie_genre", raw_table="raw_movie_genre", silver_table="movie_genre",
            raw_schema=_schema(("movieId", L), ("genreId", L)),
            layout=FileLayout("movie_genre.json", "json"),
            silver=_cols(("movieId", "movie_id"), ("genreId", "genre_id")),
            silver_schema=_schema(("movie_id", L), ("genre_id", L)),
            load=UPSERT, keys=("movie_id", "genre_id"),
            bronze_table="movie_genre",
            bronze=_cols(("movieId", "movieId"), ("genreId", "genreId")),
            bronze_schema=_schema(("movieId", L), ("genreId", L)),
        ),
        Dataset(
            name="movie_cast", raw_table="raw_movie_cast", silver_table="movie_cast",
            raw_schema=_schema(("movieId", L), ("personId", L), ("characterName", S),
                               ("genderId", L), ("castOrder", L)),
            layout=FileLayout("movie_cast.json", "json", multiline=True),
            silver=_cols(("movieId", "movie_id"), ("personId", "person_id"),
                         ("characterName", "character_name")),
            silver_schema=_schema(("movie_id", L), ("person_id", L), ("character_name", S)),
            load=UPSERT, keys=("movie_id", "person_id"),
            bronze_table="movie_cast",
            bronze=_cols(("movieId", "movieId"), ("personId", "personId"),
                         ("characterName", "characterName"), ("genderId", "genderId"),
                         ("castOrder", "castOrder")),
            bronze_schema=_schema(("movieId", L), ("personId", L), ("characterName", S),
                                  ("genderId", L), ("castOrder", L)),
        ),
        Dataset(
            name="language_role", raw_table="raw_language_role", silver_table="language_role",
            raw_schema=_schema(("roleId", L), ("languageRole", S)),
            layout=FileLayout("language_role.json", "json", multiline=True),
            silver=_cols(("roleId", "role_id"), ("languageRole", "language_role")),
            silver_schema=_schema(("role_id", L), ("language_role", S)),
            load=REPLACE_PARTITION,
            bronze_table="language_role",
            bronze=_cols(("roleId", "roleId"), ("languageRole", "languageRole")),
            bronze_schema=_schema(("roleId", L), ("languageRole", S)),
        ),
        Dataset(
            name="production_company", raw_table="raw_production_company",
            silver_table="production_company",
            raw_schema=_schema(("companyId", L), ("companyName", S)),
            layout=FileLayout("production_company", "csv", header=False),
            silver=_cols(("companyId", "company_id"), ("companyName", "company_name")),
            silver_schema=_schema(("company_id", L), ("company_name", S)),
            load=UPSERT, keys=("company_id",),
            bronze_table="production_company",
            bronze=_cols(("companyId", "company_id"), ("companyName", "company_name")),
            bronze_schema=_schema(("company_id", L), ("company_name", S)),
        ),
        Dataset(
            name="movie_company", raw_table="raw_movie_company", silver_table="movie_company",
            raw_schema=_schema(("movieId", L), ("companyId", L)),
            layout=FileLayout("movie_company", "csv", header=False),
            silver=_cols(("movieId", "movie_id"), ("companyId", "company_id")),
            silver_schema=_schema(("movie_id", L), ("company_id", L)),
            load=UPSERT, keys=("movie_id", "company_id"),
            bronze_table="movie_company",
            bronze=_cols(("movieId", "movie_id"), ("companyId", "company_id")),
            bronze_schema=_schema(("movie_id", L), ("company_id", L)),
        ),
        Dataset(
            name="movie_language", raw_table="raw_movie_language", silver_table="movie_language",
            raw_schema=_schema(("movieId", L), ("languageId", L), ("languageRoleId", L)),
            layout=FileLayout("movie_language", "json", multiline=True),
            silver=_cols(("movieId", "movie_id"), ("languageId", "language_id")),
            silver_schema=_schema(("movie_id", L), ("language_id", L)),
            load=UPSERT, keys=("movie_id", "language_id"),
            bronze_table="movie_languages",
            bronze=_cols(("movieId", "movie_id"), ("languageId", "language_id"),
                         ("languageRoleId", "language_role_id")),
            bronze_schema=_schema(("movie_id", L), ("language_id", L), ("language_role_id", L)),
        ),
        Dataset(
            name="production_country", raw_table="raw_production_country",
            silver_table="production_country",
            raw_schema=_schema(("movieId", L), ("countryId", L)),
            layout=FileLayout("production_country", "json", multiline=True),
            silver=_cols(("movieId", "movie_id"), ("countryId", "country_id")),
            silver_schema=_schema(("movie_id", L), ("country_id", L)),
            load=UPSERT, keys=("movie_id", "country_id"),
            bronze_table="production_country",
            bronze=_cols(("movieId", "movieId"), ("countryId", "countryId")),
            bronze_schema=_schema(("movieId", L), ("countryId", L)),
        ),
    ]
}

# Audit columns every silver row carries, in table order after the data columns.
AUDIT_SCHEMA = _schema(("ingestion_date", T.TimestampType()), ("environment", S), ("file_date", S))


def silver_table_schema(dataset: Dataset) -> T.StructType:
    return T.StructType(dataset.silver_schema.fields + AUDIT_SCHEMA.fields)


def by_silver_table(name: str) -> Dataset:
    for d in DATASETS.values():
        if d.silver_table == name:
            return d
    raise KeyError(name)
