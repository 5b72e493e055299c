"""Reference SQL for the jobs, written independently of the DataFrame code.

Each constant is a standalone query (DuckDB dialect) over the delivered
tables registered as views under their own names (``raw_movie``,
``raw_country``, ...).  It states what the job of the same name returns;
the tests run both and compare.  ``SILVER`` derives the silver tables
exactly as loading every delivery once leaves them (default environment
``dev``, rows stamped with the midnight of their delivery).
"""

from reelhouse.datasets import DATASETS, UPSERT

# Patterns that decide which delivered texts are values: a whole number, a
# plain decimal number and a date written exactly yyyy-MM-dd.
_WHOLE = "'[+-]?[0-9]+'"
_NUMBER = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
_DATE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

SILVER = f"""
WITH silver_movies AS (
  SELECT movieId AS movie_id, title,
         CASE WHEN regexp_full_match(budget, {_WHOLE}) THEN TRY_CAST(budget AS INTEGER) END AS budget,
         popularity,
         CASE WHEN regexp_full_match(releaseDate, {_DATE}) THEN TRY_CAST(releaseDate AS DATE) END
           AS release_date,
         revenue, durationTime AS duration_time, movieStatus AS movie_status, tagline AS tag_line,
         voteAverage AS vote_average, voteCount AS vote_count,
         CAST(year(CASE WHEN regexp_full_match(releaseDate, {_DATE})
                        THEN TRY_CAST(releaseDate AS DATE) END) AS INTEGER) AS year_release_date,
         CAST(file_date AS TIMESTAMP) AS ingestion_date, 'dev' AS environment, file_date,
         CASE WHEN regexp_full_match(revenue, {_NUMBER}) THEN TRY_CAST(revenue AS DOUBLE) END
           AS revenue_value
  FROM raw_movie),
silver_languages AS (
  SELECT languageId AS language_id, languageName AS language_name,
         CAST(file_date AS TIMESTAMP) AS ingestion_date, 'dev' AS environment, file_date
  FROM raw_language),
silver_genre AS (
  SELECT genreId AS genre_id, genreName AS genre_name,
         CAST(file_date AS TIMESTAMP) AS ingestion_date, 'dev' AS environment, file_date
  FROM raw_genre),
silver_country AS (
  SELECT countryId AS country_id, countryName AS country_name,
         CAST(file_date AS TIMESTAMP) AS ingestion_date, 'dev' AS environment, file_date
  FROM raw_country),
silver_person AS (
  SELECT personId AS person_id, personName.forename || personName.surname AS name,
         CAST(file_date AS TIMESTAMP) AS ingestion_date, 'dev' AS environment, file_date
  FROM raw_person),
silver_movie_genre AS (
  SELECT movieId AS movie_id, genreId AS genre_id,
         CAST(file_date AS TIMESTAMP) AS ingestion_date, 'dev' AS environment, file_date
  FROM raw_movie_genre),
silver_movie_cast AS (
  SELECT movieId AS movie_id, personId AS person_id, characterName AS character_name,
         CAST(file_date AS TIMESTAMP) AS ingestion_date, 'dev' AS environment, file_date
  FROM raw_movie_cast),
silver_language_role AS (
  SELECT roleId AS role_id, languageRole AS language_role,
         CAST(file_date AS TIMESTAMP) AS ingestion_date, 'dev' AS environment, file_date
  FROM raw_language_role),
silver_production_company AS (
  SELECT companyId AS company_id, companyName AS company_name,
         CAST(file_date AS TIMESTAMP) AS ingestion_date, 'dev' AS environment, file_date
  FROM raw_production_company),
silver_movie_company AS (
  SELECT movieId AS movie_id, companyId AS company_id,
         CAST(file_date AS TIMESTAMP) AS ingestion_date, 'dev' AS environment, file_date
  FROM raw_movie_company),
silver_movie_language AS (
  SELECT movieId AS movie_id, languageId AS language_id,
         CAST(file_date AS TIMESTAMP) AS ingestion_date, 'dev' AS environment, file_date
  FROM raw_movie_language),
silver_production_country AS (
  SELECT movieId AS movie_id, countryId AS country_id,
         CAST(file_date AS TIMESTAMP) AS ingestion_date, 'dev' AS environment, file_date
  FROM raw_production_country)
"""

SILVER_COLUMNS = {
    "silver_movies": "movie_id, title, budget, popularity, release_date, revenue, duration_time, "
                     "movie_status, tag_line, vote_average, vote_count, year_release_date, "
                     "ingestion_date, environment, file_date",
}


def _silver_select(table: str) -> str:
    cols = SILVER_COLUMNS.get(table, "*")
    return SILVER + f"SELECT {cols} FROM {table}"


SILVER_MOVIES_SQL = _silver_select("silver_movies")
SILVER_LANGUAGES_SQL = _silver_select("silver_languages")
SILVER_GENRE_SQL = _silver_select("silver_genre")
SILVER_COUNTRY_SQL = _silver_select("silver_country")
SILVER_PERSON_SQL = _silver_select("silver_person")
SILVER_MOVIE_GENRE_SQL = _silver_select("silver_movie_genre")
SILVER_MOVIE_CAST_SQL = _silver_select("silver_movie_cast")
SILVER_LANGUAGE_ROLE_SQL = _silver_select("silver_language_role")
SILVER_PRODUCTION_COMPANY_SQL = _silver_select("silver_production_company")
SILVER_MOVIE_COMPANY_SQL = _silver_select("silver_movie_company")
SILVER_MOVIE_LANGUAGE_SQL = _silver_select("silver_movie_language")
SILVER_PRODUCTION_COUNTRY_SQL = _silver_select("silver_production_country")

BRONZE_MOVIES_SQL = """
SELECT movieId, title, budget, homePage, overview, popularity, releaseDate, revenue,
       durationTime, movieStatus, tagline, voteAverage, voteCount FROM raw_movie"""
BRONZE_LANGUAGE_SQL = "SELECT languageId, languageName FROM raw_language"
BRONZE_GENRE_SQL = "SELECT genreId, genreName FROM raw_genre"
BRONZE_COUNTRIES_SQL = "SELECT countryId, countryIsoCode, countryName FROM raw_country"
BRONZE_PERSON_SQL = """
SELECT personId, personName.forename AS forename, personName.surname AS surname FROM raw_person"""
BRONZE_MOVIE_GENRE_SQL = "SELECT movieId, genreId FROM raw_movie_genre"
BRONZE_MOVIE_CAST_SQL = """
SELECT movieId, personId, characterName, genderId, castOrder FROM raw_movie_cast"""
BRONZE_LANGUAGE_ROLE_SQL = "SELECT roleId, languageRole FROM raw_language_role"
BRONZE_PRODUCTION_COMPANY_SQL = """
SELECT companyId AS company_id, companyName AS company_name FROM raw_production_company"""
BRONZE_MOVIE_COMPANY_SQL = "SELECT movieId AS movie_id, companyId AS company_id FROM raw_movie_company"
BRONZE_MOVIE_LANGUAGES_SQL = """
SELECT movieId AS movie_id, languageId AS language_id, languageRoleId AS language_role_id
FROM raw_movie_language"""
BRONZE_PRODUCTION_COUNTRY_SQL = "SELECT movieId, countryId FROM raw_production_country"


def _ranking(bridge: str, dim: str, key: str, name: str) -> str:
    return f""",
pairs AS (
  SELECT DISTINCT b.file_date, b.movie_id, d.{name}
  FROM {bridge} b JOIN (SELECT DISTINCT {key}, {name} FROM {dim}) d ON b.{key} = d.{key}),
totals AS (
  SELECT m.file_date, m.year_release_date, p.{name},
         CAST(SUM(m.budget) AS BIGINT) AS total_budget, SUM(m.revenue_value) AS total_revenue
  FROM silver_movies m JOIN pairs p ON m.file_date = p.file_date AND m.movie_id = p.movie_id
  WHERE m.year_release_date >= 2015
  GROUP BY 1, 2, 3)
SELECT year_release_date, {name}, total_budget, total_revenue,
       CAST(DENSE_RANK() OVER (PARTITION BY file_date, year_release_date
            ORDER BY total_budget DESC NULLS LAST, total_revenue DESC NULLS LAST) AS INTEGER) AS rank,
       CAST(file_date AS DATE) AS create_date
FROM totals"""


COUNTRY_RANKING_SQL = SILVER + _ranking("silver_production_country", "silver_country",
                                        "country_id", "country_name")
LANGUAGE_RANKING_SQL = SILVER + _ranking("silver_movie_language", "silver_languages",
                                         "language_id", "language_name")
COMPANY_RANKING_SQL = SILVER + _ranking("silver_movie_company", "silver_production_company",
                                        "company_id", "company_name")
GENRE_RANKING_SQL = (SILVER + _ranking("silver_movie_genre", "silver_genre", "genre_id", "genre_name")
                     + "\nQUALIFY create_date = MAX(create_date) OVER (PARTITION BY year_release_date, genre_name)")

MOVIE_GENRE_LANGUAGE_SQL = SILVER + """,
langs AS (
  SELECT b.file_date, b.movie_id, d.language_name, MIN(d.language_id) AS language_id
  FROM silver_movie_language b
  JOIN (SELECT DISTINCT language_id, language_name FROM silver_languages) d
    ON b.language_id = d.language_id
  GROUP BY 1, 2, 3),
genres AS (
  SELECT b.file_date, b.movie_id, d.genre_name, MIN(d.genre_id) AS genre_id
  FROM silver_movie_genre b
  JOIN (SELECT DISTINCT genre_id, genre_name FROM silver_genre) d ON b.genre_id = d.genre_id
  GROUP BY 1, 2, 3),
rows AS (
  SELECT m.movie_id, l.language_id, g.genre_id, m.title, m.duration_time, m.release_date,
         m.vote_average, l.language_name, g.genre_name, CAST(m.file_date AS DATE) AS create_date
  FROM silver_movies m
  JOIN langs l ON m.file_date = l.file_date AND m.movie_id = l.movie_id
  JOIN genres g ON m.file_date = g.file_date AND m.movie_id = g.movie_id
  WHERE m.year_release_date >= 2000)
SELECT * FROM rows
QUALIFY create_date = MAX(create_date) OVER (PARTITION BY movie_id, language_id, genre_id)"""

COUNTRY_COMPANY_SQL = SILVER + """,
countries AS (
  SELECT b.file_date, b.movie_id, d.country_name, MIN(d.country_id) AS country_id
  FROM silver_production_country b
  JOIN (SELECT DISTINCT country_id, country_name FROM silver_country) d ON b.country_id = d.country_id
  GROUP BY 1, 2, 3),
companies AS (
  SELECT pc.file_date, mc.movie_id, pc.company_name, MIN(pc.company_id) AS company_id
  FROM silver_production_company pc
  JOIN (SELECT DISTINCT movie_id, company_id FROM silver_movie_company) mc
    ON pc.company_id = mc.company_id
  GROUP BY 1, 2, 3),
rows AS (
  SELECT m.movie_id, m.title, m.budget, m.popularity, m.release_date, m.revenue, m.duration_time,
         m.movie_status, m.tag_line, m.vote_average, m.vote_count, m.year_release_date,
         m.ingestion_date, m.environment, m.file_date, c.country_id, c.country_name,
         p.company_name, p.company_id, CAST(m.file_date AS DATE) AS create_date
  FROM silver_movies m
  JOIN countries c ON m.file_date = c.file_date AND m.movie_id = c.movie_id
  JOIN companies p ON m.file_date = p.file_date AND m.movie_id = p.movie_id
  WHERE m.year_release_date >= 2010)
SELECT * FROM rows
QUALIFY create_date = MAX(create_date) OVER (PARTITION BY movie_id, country_id, company_id)"""

_FACTS = SILVER + """,
facts AS (
  SELECT DISTINCT m.year_release_date, c.country_name, p.company_name,
         CAST(m.budget AS DOUBLE) AS budget, m.revenue_value AS revenue,
         m.movie_id, pc.country_id, mc.company_id
  FROM silver_movies m
  JOIN silver_production_country pc ON m.movie_id = pc.movie_id
  JOIN silver_country c ON pc.country_id = c.country_id
  JOIN silver_movie_company mc ON m.movie_id = mc.movie_id
  JOIN silver_production_company p ON mc.company_id = p.company_id
  WHERE m.file_date = (SELECT MAX(file_date) FROM raw_movie))"""

MOVIE_FACTS_SQL = _FACTS + """
SELECT *, CAST((SELECT MAX(file_date) FROM raw_movie) AS DATE) AS created_date,
       CAST(NULL AS DATE) AS updated_date
FROM facts"""


def _mean_2dp(x: str) -> str:
    # Mean of whole-valued numbers rounded half up to 2 places, in exact integer arithmetic.
    return (f"CAST(CAST((CAST(SUM({x}) AS HUGEINT) * 200 + COUNT({x})) // (2 * COUNT({x})) "
            f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))")


def _top(source: str, key: str, count_name: str, count_expr: str, money: str = "DOUBLE") -> str:
    return f"""
SELECT {key}, {count_expr} AS {count_name}, CAST(SUM(budget) AS {money}) AS total_budget,
       {_mean_2dp('budget')} AS avg_budget, SUM(revenue) AS total_revenue,
       {_mean_2dp('revenue')} AS avg_revenue
FROM {source}
WHERE year_release_date BETWEEN 2010 AND 2015
GROUP BY {key}
ORDER BY total_revenue DESC NULLS LAST, {key} ASC NULLS LAST
LIMIT 10"""


TOP_COUNTRIES_SQL = _FACTS + _top("facts", "country_name", "total_country", "COUNT(country_name)")
TOP_COMPANIES_SQL = _FACTS + _top("facts", "company_name", "total_company", "COUNT(company_name)")
TOP_COUNTRIES_PER_MOVIE_SQL = _FACTS + _top(
    "(SELECT DISTINCT country_name, movie_id, year_release_date, budget, revenue FROM facts)",
    "country_name", "total_country", "COUNT(*)")
TOP_COMPANIES_PER_MOVIE_SQL = _FACTS + _top(
    "(SELECT DISTINCT company_name, movie_id, year_release_date, budget, revenue FROM facts)",
    "company_name", "total_company", "COUNT(*)")

COUNTRY_TOTALS_SQL = (
    "WITH ranking AS (" + COUNTRY_RANKING_SQL + ")\n"
    + _top("(SELECT country_name, year_release_date, total_budget AS budget, "
           "total_revenue AS revenue FROM ranking)",
           "country_name", "total_country", "COUNT(*)", money="BIGINT"))

YEAR_LEADERBOARD_SQL = (
    "WITH ranking AS (" + COUNTRY_RANKING_SQL + ")\n"
    "SELECT * FROM ranking WHERE year_release_date = 2015 ORDER BY rank, create_date, country_name NULLS LAST")

TITLES_SQL = ("WITH cc AS (" + COUNTRY_COMPANY_SQL + ")\n"
              "SELECT movie_id, country_id, company_id, title, budget, revenue, duration_time, "
              "release_date, country_name, company_name, create_date FROM cc "
              "ORDER BY title ASC NULLS FIRST")

# --- audits -------------------------------------------------------------------

AUDIT_RAW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, file_date, COUNT(*) AS row_count FROM raw_{name} GROUP BY file_date"
    for name in ("movie", "language", "genre", "country", "person", "movie_genre", "movie_cast",
                 "language_role", "production_company", "movie_company", "movie_language",
                 "production_country"))

AUDIT_BATCH_COUNTS_SQL = SILVER + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, file_date, COUNT(*) AS row_count FROM {t} GROUP BY file_date"
    for t in ("silver_movies", "silver_languages", "silver_genre", "silver_country", "silver_person",
              "silver_movie_genre", "silver_movie_cast", "silver_language_role",
              "silver_production_company", "silver_movie_company", "silver_movie_language",
              "silver_production_country"))

TABLE_ROW_COUNTS_SQL = SILVER + """
SELECT 'movies' AS label, COUNT(*) AS row_count FROM silver_movies
UNION ALL SELECT 'genres', COUNT(*) FROM silver_movie_genre
UNION ALL SELECT 'languages', COUNT(*) FROM silver_language_role"""

DUPLICATE_GAP_SQL = SILVER + """
SELECT COUNT(*) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT movie_id, title, budget, popularity, release_date,
               revenue, duration_time, movie_status, tag_line, vote_average, vote_count,
               year_release_date, environment, file_date FROM silver_movies)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT movie_id, title, budget, popularity,
               release_date, revenue, duration_time, movie_status, tag_line, vote_average,
               vote_count, year_release_date, environment, file_date FROM silver_movies))
         AS repeated_rows
FROM silver_movies"""

DUPLICATE_ROWS_SQL = SILVER + """
SELECT movie_id, title, budget, release_date, revenue, year_release_date, file_date,
       COUNT(*) OVER (PARTITION BY movie_id, file_date) AS cnt
FROM silver_movies
QUALIFY cnt > 1"""

DISTINCT_RELEASE_YEARS_SQL = SILVER + """
SELECT DISTINCT year_release_date FROM silver_movies ORDER BY year_release_date NULLS FIRST LIMIT 20"""

STAGE_COUNTS_SQL = ("WITH mgl AS (" + MOVIE_GENRE_LANGUAGE_SQL.replace(
    "QUALIFY create_date = MAX(create_date) OVER (PARTITION BY movie_id, language_id, genre_id)",
    "WHERE create_date = (SELECT CAST(MAX(file_date) AS DATE) FROM raw_movie)") + "),\n"
    + "latest AS (SELECT MAX(file_date) AS d FROM raw_movie)\n" + """
SELECT 'movies' AS stage, COUNT(*) AS row_count FROM raw_movie WHERE file_date = (SELECT d FROM latest)
UNION ALL SELECT 'movie_language', COUNT(*) FROM raw_movie_language WHERE file_date = (SELECT d FROM latest)
UNION ALL SELECT 'movie_genre', COUNT(*) FROM raw_movie_genre WHERE file_date = (SELECT d FROM latest)
UNION ALL SELECT 'movies_since_2000', COUNT(*) FROM raw_movie
  WHERE file_date = (SELECT d FROM latest) AND regexp_full_match(releaseDate, """ + _DATE + """)
    AND year(TRY_CAST(releaseDate AS DATE)) >= 2000
UNION ALL SELECT 'result', COUNT(*) FROM mgl""")

DUPLICATE_GROUPS_SQL = ("WITH mgl AS (" + MOVIE_GENRE_LANGUAGE_SQL + ")\n" + """
SELECT title, language_name, genre_name, create_date, COUNT(*) AS cnt
FROM mgl GROUP BY ALL HAVING COUNT(*) > 1""")

BRIDGE_ORPHANS_SQL = SILVER + """,
movie_ids AS (SELECT DISTINCT movie_id FROM silver_movies WHERE movie_id IS NOT NULL),
flags AS (
  SELECT 'movie_cast' AS bridge, file_date, movie_id, person_id AS dim_id, 'person' AS dim,
         person_id IN (SELECT person_id FROM silver_person WHERE person_id IS NOT NULL) AS known
  FROM silver_movie_cast
  UNION ALL SELECT 'movie_genre', file_date, movie_id, genre_id, 'genre',
         genre_id IN (SELECT genre_id FROM silver_genre WHERE genre_id IS NOT NULL)
  FROM silver_movie_genre
  UNION ALL SELECT 'movie_language', file_date, movie_id, language_id, 'language',
         language_id IN (SELECT language_id FROM silver_languages WHERE language_id IS NOT NULL)
  FROM silver_movie_language
  UNION ALL SELECT 'movie_company', file_date, movie_id, company_id, 'company',
         company_id IN (SELECT company_id FROM silver_production_company WHERE company_id IS NOT NULL)
  FROM silver_movie_company
  UNION ALL SELECT 'production_country', file_date, movie_id, country_id, 'country',
         country_id IN (SELECT country_id FROM silver_country WHERE country_id IS NOT NULL)
  FROM silver_production_country),
orphans AS (
  SELECT bridge, 'movie' AS missing, file_date FROM flags
  WHERE movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM movie_ids)
  UNION ALL
  SELECT bridge, dim, file_date FROM flags WHERE dim_id IS NULL OR NOT known)
SELECT bridge, missing, file_date, COUNT(*) AS row_count FROM orphans GROUP BY ALL"""

# Movies per unordered pair of known genres found together on a current movie.
GENRE_PAIR_COUNTS_SQL = SILVER + """,
current_ids AS (SELECT DISTINCT movie_id FROM silver_movies WHERE movie_id IS NOT NULL),
known AS (SELECT DISTINCT genre_id FROM silver_genre WHERE genre_id IS NOT NULL),
links AS (
  SELECT DISTINCT mg.movie_id, mg.genre_id
  FROM silver_movie_genre mg
  JOIN known k ON mg.genre_id = k.genre_id
  JOIN current_ids c ON mg.movie_id = c.movie_id)
SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, COUNT(*) AS movie_count
FROM links a JOIN links b ON a.movie_id = b.movie_id AND a.genre_id < b.genre_id
GROUP BY a.genre_id, b.genre_id
"""

# Companies holding at least 1% of the distinct movie-company links, with exact counts.
TOP_COMPANIES_BY_LINKS_SQL = SILVER + """,
links AS (
  SELECT DISTINCT movie_id, company_id FROM silver_movie_company
  WHERE movie_id IS NOT NULL AND company_id IS NOT NULL),
per_company AS (SELECT company_id, COUNT(*) AS movies FROM links GROUP BY company_id),
total AS (SELECT SUM(movies) AS n FROM per_company)
SELECT company_id, movies FROM per_company, total WHERE movies * 100 >= n
"""


RELATED_MOVIES_SQL = SILVER + """,
credits AS (SELECT DISTINCT movie_id, person_id FROM silver_movie_cast
            WHERE movie_id IS NOT NULL AND person_id IS NOT NULL AND person_id <> 1),
weights AS (SELECT person_id, 1.0::DOUBLE / COUNT(*) AS weight FROM credits GROUP BY person_id)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, CAST(COUNT(*) AS INTEGER) AS shared,
       SUM(weight) AS score
FROM credits a JOIN credits b ON a.person_id = b.person_id AND a.movie_id < b.movie_id
     JOIN weights w ON w.person_id = a.person_id
GROUP BY ALL HAVING SUM(weight) >= 0.1 - 1e-9"""

REVENUE_CUBE_SQL = SILVER + """,
latest AS (SELECT movie_id, MAX(file_date) AS file_date FROM silver_movies
           WHERE movie_id IS NOT NULL GROUP BY movie_id),
once AS (SELECT movie_id, MAX(year_release_date) AS y, MAX(budget) AS budget, MAX(revenue_value) AS revenue
         FROM silver_movies JOIN latest USING (movie_id, file_date) GROUP BY movie_id),
linked AS (SELECT m.*, g.genre_id AS g, c.country_id AS c FROM once m
           LEFT JOIN silver_movie_genre g ON g.movie_id = m.movie_id AND g.genre_id IS NOT NULL
           LEFT JOIN silver_production_country c ON c.movie_id = m.movie_id AND c.country_id IS NOT NULL),
flags AS (SELECT * FROM (VALUES (true), (false)) a(by_year), (VALUES (true), (false)) b(by_genre),
                        (VALUES (true), (false)) c(by_country)),
member AS (SELECT DISTINCT by_year, by_genre, by_country, CASE WHEN by_year THEN y END AS year_release_date,
                  CASE WHEN by_genre THEN g END AS genre_id, CASE WHEN by_country THEN c END AS country_id,
                  movie_id, budget, revenue
           FROM linked, flags)
SELECT by_year, by_genre, by_country, year_release_date, genre_id, country_id, COUNT(*) AS movie_count,
       CAST(SUM(budget) AS BIGINT) AS total_budget, SUM(revenue) AS total_revenue
FROM member GROUP BY ALL"""


def _named_ids(bridge: str, dimension: str, key: str, name: str) -> str:
    # Per movie the linked ids in ascending order with their latest names.
    return f"""SELECT movie_id, list({key} ORDER BY {key}) AS ids, list(name ORDER BY {key}) AS names
FROM (SELECT DISTINCT movie_id, {key} FROM {bridge} WHERE movie_id IS NOT NULL AND {key} IS NOT NULL)
LEFT JOIN (SELECT {key}, MAX({name}) AS name FROM {dimension}
           WHERE ({key}, file_date) IN (SELECT ({key}, MAX(file_date)) FROM {dimension} GROUP BY {key})
           GROUP BY {key}) USING ({key}) GROUP BY movie_id"""


MOVIE_DOCUMENTS_SQL = SILVER + f""",
g AS ({_named_ids("silver_movie_genre", "silver_genre", "genre_id", "genre_name")}),
l AS ({_named_ids("silver_movie_language", "silver_languages", "language_id", "language_name")}),
c AS ({_named_ids("silver_production_country", "silver_country", "country_id", "country_name")}),
p AS ({_named_ids("silver_movie_company", "silver_production_company", "company_id", "company_name")}),
billed AS (SELECT movieId AS movie_id, personId AS person_id, MIN(castOrder) AS place FROM raw_movie_cast
           WHERE movieId IS NOT NULL AND personId IS NOT NULL GROUP BY ALL),
persons AS (SELECT person_id, MAX(name) AS name FROM silver_person
            WHERE (person_id, file_date) IN (SELECT (person_id, MAX(file_date)) FROM silver_person GROUP BY person_id)
            GROUP BY person_id),
cast_list AS (SELECT movie_id, list(person_id ORDER BY place NULLS LAST, person_id) AS ids,
                     list(name ORDER BY place NULLS LAST, person_id) AS names
              FROM billed LEFT JOIN persons USING (person_id) GROUP BY movie_id)
SELECT m.movie_id, COALESCE(g.ids, []), COALESCE(g.names, []), COALESCE(l.ids, []), COALESCE(l.names, []),
       COALESCE(c.ids, []), COALESCE(c.names, []), COALESCE(p.ids, []), COALESCE(p.names, []),
       COALESCE(cast_list.ids, []), COALESCE(cast_list.names, [])
FROM (SELECT DISTINCT movie_id FROM silver_movies WHERE movie_id IS NOT NULL) m
LEFT JOIN g USING (movie_id) LEFT JOIN l USING (movie_id) LEFT JOIN c USING (movie_id)
LEFT JOIN p USING (movie_id) LEFT JOIN cast_list USING (movie_id)"""

COMPANY_RETURN_SQL = _FACTS + """,
counted AS (SELECT DISTINCT company_id, movie_id, budget, revenue FROM facts WHERE budget > 0 AND revenue > 0)
SELECT company_id, COUNT(DISTINCT movie_id) AS movie_count, SUM(budget) AS total_budget,
       SUM(revenue) AS total_revenue, SUM(revenue) / SUM(budget) AS return_ratio
FROM counted GROUP BY company_id ORDER BY return_ratio DESC, company_id"""

# Delivered columns, to profile each on its own.
_DELIVERED = {
    "movie": ["movieId", "title", "budget", "homePage", "overview", "popularity", "yearReleaseDate",
              "releaseDate", "revenue", "durationTime", "movieStatus", "tagline", "voteAverage", "voteCount"],
    "language": ["languageId", "languageCode", "languageName"],
    "genre": ["genreId", "genreName"],
    "country": ["countryId", "countryIsoCode", "countryName"],
    "person": ["personId", "personName.forename", "personName.surname"],
    "movie_genre": ["movieId", "genreId"],
    "movie_cast": ["movieId", "personId", "characterName", "genderId", "castOrder"],
    "language_role": ["roleId", "languageRole"],
    "production_company": ["companyId", "companyName"],
    "movie_company": ["movieId", "companyId"],
    "movie_language": ["movieId", "languageId", "languageRoleId"],
    "production_country": ["movieId", "countryId"],
}

DELIVERY_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS dataset, file_date, '{column}' AS column_name, CAST(SUM(n) AS BIGINT) AS row_count,
       CAST(COALESCE(SUM(n) FILTER (v IS NULL), 0) AS BIGINT) AS null_count, COUNT(v) AS distinct_count,
       FIRST(v ORDER BY v IS NULL, n DESC, v) AS top_value,
       COALESCE(MAX(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM (SELECT file_date, CAST({column} AS VARCHAR) AS v, COUNT(*) AS n FROM raw_{table} GROUP BY ALL)
GROUP BY file_date""" for table, columns in _DELIVERED.items() for column in columns)

# After a faultless load every delivered row is stored once.
RECONCILIATION_SQL = ("SELECT table_name, file_date, row_count AS expected_rows, row_count AS stored_rows, "
                      "0 AS missing_rows, 0 AS unexpected_rows FROM (" + AUDIT_BATCH_COUNTS_SQL + ")")

MOVIE_PREVIEW_SQL = """
SELECT movieId, title, budget, releaseDate, revenue FROM raw_movie
ORDER BY movieId NULLS LAST, title NULLS FIRST, budget NULLS FIRST, releaseDate NULLS FIRST, revenue NULLS FIRST
LIMIT 5"""

DEDUP_TABLES_SQL = SILVER + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, COUNT(*) AS rows_before, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS rows_after, 'ok' AS status FROM {table}"
    for table in ("silver_production_country", "silver_movie_company", "silver_country",
                  "silver_production_company"))


def _strict_sql(ds) -> str:
    keys = ", ".join(ds.keys)
    return f"""SELECT '{ds.silver_name}' AS table_name, file_date, CAST(SUM(n) AS BIGINT) AS row_count,
CAST(SUM(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeated_keys,
CAST(CASE WHEN MAX(n) > 1 THEN 0 ELSE SUM(n) END AS BIGINT) AS loaded_rows
FROM (SELECT file_date, {keys}, COUNT(*) AS n FROM {ds.silver_name} GROUP BY file_date, {keys}) GROUP BY file_date"""


STRICT_LOAD_SQL = SILVER + "\n" + "\nUNION ALL\n".join(_strict_sql(ds) for ds in DATASETS.values() if ds.load == UPSERT)

_LATEST = """
latest AS (
  SELECT m.movie_id, MAX(year_release_date) AS year_release_date, MAX(revenue_value) AS revenue,
         MAX(release_date) AS release_date, MAX(budget) AS budget
  FROM silver_movies m JOIN (SELECT movie_id, MAX(file_date) AS file_date FROM silver_movies GROUP BY movie_id) l
       ON m.movie_id = l.movie_id AND m.file_date = l.file_date GROUP BY m.movie_id)"""


def _linked_sql(table: str, key: str) -> str:
    return f"(SELECT COUNT(DISTINCT l.{key}) FROM silver_{table} l WHERE l.movie_id = m.movie_id)"


CATALOGUE_TABLES_SQL = SILVER + f"""
SELECT movie_id, {_linked_sql("movie_genre", "genre_id")}, {_linked_sql("movie_language", "language_id")},
       {_linked_sql("production_country", "country_id")}, {_linked_sql("movie_company", "company_id")},
       {_linked_sql("movie_cast", "person_id")}
FROM (SELECT DISTINCT movie_id FROM silver_movies WHERE movie_id IS NOT NULL) m"""

PERFORMER_CAREERS_SQL = SILVER + "," + _LATEST + """,
years AS (
  SELECT person_id, year_release_date, COUNT(*) AS movie_count, SUM(COALESCE(revenue, 0)) AS revenue
  FROM (SELECT DISTINCT movie_id, person_id FROM silver_movie_cast WHERE person_id <> 1) JOIN latest USING (movie_id)
  WHERE year_release_date IS NOT NULL GROUP BY person_id, year_release_date)
SELECT person_id, year_release_date, movie_count, revenue,
       CAST(SUM(movie_count) OVER w AS BIGINT) AS movies_so_far, SUM(revenue) OVER w AS revenue_so_far,
       year_release_date - LAG(year_release_date) OVER w AS years_since_previous
FROM years WINDOW w AS (PARTITION BY person_id ORDER BY year_release_date)"""

RELEASE_COMPETITION_SQL = SILVER + "," + _LATEST + """,
dated AS (
  SELECT DISTINCT l.movie_id, g.genre_id, l.release_date, COALESCE(l.budget, 0) AS budget
  FROM latest l JOIN silver_movie_genre g ON l.movie_id = g.movie_id
  WHERE l.release_date IS NOT NULL AND g.genre_id IS NOT NULL)
SELECT a.movie_id, a.genre_id, COUNT(b.movie_id) AS rival_count, CAST(COALESCE(SUM(b.budget), 0) AS BIGINT) AS rival_budget
FROM dated a LEFT JOIN dated b ON a.genre_id = b.genre_id AND a.movie_id <> b.movie_id
     AND abs(date_diff('day', a.release_date, b.release_date)) <= 7
GROUP BY a.movie_id, a.genre_id"""

# Every delivery's state is counted from the start: by movie, then by year and country.
COUNTRY_TOTAL_CHANGES_SQL = SILVER + """,
days AS (SELECT file_date AS day, LAG(file_date) OVER (ORDER BY file_date) AS before
         FROM (SELECT DISTINCT file_date FROM silver_movies)),
newest AS (SELECT day, movie_id, MIN(file_date) AS first_date, MAX(file_date) AS file_date
           FROM days JOIN silver_movies ON file_date <= day WHERE movie_id IS NOT NULL GROUP BY day, movie_id),
versions AS (SELECT day, n.movie_id, first_date, MAX(year_release_date) AS year_release_date,
                    COALESCE(MAX(revenue_value), 0) AS revenue
             FROM newest n JOIN silver_movies m ON n.movie_id = m.movie_id AND n.file_date = m.file_date
             GROUP BY day, n.movie_id, first_date),
counted AS (SELECT v.day, v.movie_id, first_date, year_release_date, country_id, revenue
            FROM versions v JOIN (SELECT DISTINCT day, movie_id, country_id FROM days JOIN silver_production_country
                                  ON file_date <= day WHERE country_id IS NOT NULL) c
                 ON v.day = c.day AND v.movie_id = c.movie_id
            WHERE year_release_date >= 2015),
moves AS (SELECT day, year_release_date, country_id, 1 AS n, revenue AS after, 0 AS earlier,
                 CASE WHEN first_date = day THEN revenue ELSE 0 END AS fresh FROM counted
          UNION ALL
          SELECT d.day, year_release_date, country_id, 0, 0, revenue, 0 FROM counted c JOIN days d ON c.day = d.before)
SELECT day AS file_date, year_release_date, country_id, CAST(SUM(n) AS BIGINT) AS movie_count,
       SUM(after) AS total_revenue, SUM(fresh) AS revenue_new, SUM(after) - SUM(earlier) - SUM(fresh) AS revenue_corrected
FROM moves GROUP BY day, year_release_date, country_id"""

# Every pair of movies with a common performer, the placeholder left out.
_CAST_OVERLAP = """,
credits AS (SELECT DISTINCT movie_id, person_id FROM silver_movie_cast WHERE movie_id IS NOT NULL AND person_id <> 1),
sizes AS (SELECT movie_id, COUNT(*) AS n FROM credits GROUP BY movie_id),
overlap AS (
  SELECT p.*, shared / (a.n + b.n - shared) AS similarity
  FROM (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, COUNT(*) AS shared
        FROM credits a JOIN credits b ON a.person_id = b.person_id AND a.movie_id <> b.movie_id GROUP BY ALL) p
       JOIN sizes a ON a.movie_id = movie_a JOIN sizes b ON b.movie_id = movie_b)"""

SIMILAR_CASTS_SQL = SILVER + _CAST_OVERLAP + """
SELECT movie_a, movie_b, similarity FROM overlap WHERE movie_a < movie_b AND similarity >= 0.6"""

MOST_SIMILAR_CASTS_SQL = SILVER + _CAST_OVERLAP + """
SELECT movie_a AS movie_id, movie_b AS other_movie_id, similarity,
       ROW_NUMBER() OVER (PARTITION BY movie_a ORDER BY similarity DESC, movie_b) AS rnk
FROM overlap QUALIFY rnk <= 5"""
