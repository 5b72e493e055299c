"""Every job with reference SQL returns exactly the rows the SQL states."""

import pytest

from reelhouse import jobs
from reelhouse.plans import reference_sql as R
from tests.compare import assert_same_bag, duck, rows_of, sql_rows
from tests.conftest import data_dir

CASES = {
    "bronze_movies": (jobs.bronze_movies, R.BRONZE_MOVIES_SQL),
    "bronze_language": (jobs.bronze_language, R.BRONZE_LANGUAGE_SQL),
    "bronze_genre": (jobs.bronze_genre, R.BRONZE_GENRE_SQL),
    "bronze_countries": (jobs.bronze_countries, R.BRONZE_COUNTRIES_SQL),
    "bronze_person": (jobs.bronze_person, R.BRONZE_PERSON_SQL),
    "bronze_movie_genre": (jobs.bronze_movie_genre, R.BRONZE_MOVIE_GENRE_SQL),
    "bronze_movie_cast": (jobs.bronze_movie_cast, R.BRONZE_MOVIE_CAST_SQL),
    "bronze_language_role": (jobs.bronze_language_role, R.BRONZE_LANGUAGE_ROLE_SQL),
    "bronze_production_company": (jobs.bronze_production_company, R.BRONZE_PRODUCTION_COMPANY_SQL),
    "bronze_movie_company": (jobs.bronze_movie_company, R.BRONZE_MOVIE_COMPANY_SQL),
    "bronze_movie_languages": (jobs.bronze_movie_languages, R.BRONZE_MOVIE_LANGUAGES_SQL),
    "bronze_production_country": (jobs.bronze_production_country, R.BRONZE_PRODUCTION_COUNTRY_SQL),
    "silver_movies": (jobs.silver_movies, R.SILVER_MOVIES_SQL),
    "silver_languages": (jobs.silver_languages, R.SILVER_LANGUAGES_SQL),
    "silver_genre": (jobs.silver_genre, R.SILVER_GENRE_SQL),
    "silver_country": (jobs.silver_country, R.SILVER_COUNTRY_SQL),
    "silver_person": (jobs.silver_person, R.SILVER_PERSON_SQL),
    "silver_movie_genre": (jobs.silver_movie_genre, R.SILVER_MOVIE_GENRE_SQL),
    "silver_movie_cast": (jobs.silver_movie_cast, R.SILVER_MOVIE_CAST_SQL),
    "silver_language_role": (jobs.silver_language_role, R.SILVER_LANGUAGE_ROLE_SQL),
    "silver_production_company": (jobs.silver_production_company, R.SILVER_PRODUCTION_COMPANY_SQL),
    "silver_movie_company": (jobs.silver_movie_company, R.SILVER_MOVIE_COMPANY_SQL),
    "silver_movie_language": (jobs.silver_movie_language, R.SILVER_MOVIE_LANGUAGE_SQL),
    "silver_production_country": (jobs.silver_production_country, R.SILVER_PRODUCTION_COUNTRY_SQL),
    "gold_country_ranking": (jobs.gold_country_ranking, R.COUNTRY_RANKING_SQL),
    "gold_genre_ranking": (jobs.gold_genre_ranking, R.GENRE_RANKING_SQL),
    "gold_movie_genre_language": (jobs.gold_movie_genre_language, R.MOVIE_GENRE_LANGUAGE_SQL),
    "gold_country_company": (jobs.gold_country_company, R.COUNTRY_COMPANY_SQL),
    "gold_movie_facts": (jobs.gold_movie_facts, R.MOVIE_FACTS_SQL),
    "language_yearly_ranking": (jobs.language_yearly_ranking, R.LANGUAGE_RANKING_SQL),
    "company_yearly_ranking": (jobs.company_yearly_ranking, R.COMPANY_RANKING_SQL),
    "report_top_countries": (jobs.report_top_countries, R.TOP_COUNTRIES_SQL),
    "report_top_companies": (jobs.report_top_companies, R.TOP_COMPANIES_SQL),
    "report_top_countries_per_movie": (jobs.report_top_countries_per_movie, R.TOP_COUNTRIES_PER_MOVIE_SQL),
    "report_top_companies_per_movie": (jobs.report_top_companies_per_movie, R.TOP_COMPANIES_PER_MOVIE_SQL),
    "report_country_totals": (jobs.report_country_totals, R.COUNTRY_TOTALS_SQL),
    "report_year_leaderboard": (jobs.report_year_leaderboard, R.YEAR_LEADERBOARD_SQL),
    "report_titles": (jobs.report_titles, R.TITLES_SQL),
    "audit_raw_counts": (jobs.audit_raw_counts, R.AUDIT_RAW_COUNTS_SQL),
    "audit_batch_counts": (jobs.audit_batch_counts, R.AUDIT_BATCH_COUNTS_SQL),
    "table_row_counts": (jobs.table_row_counts, R.TABLE_ROW_COUNTS_SQL),
    "audit_duplicate_gap": (jobs.audit_duplicate_gap, R.DUPLICATE_GAP_SQL),
    "window_duplicate_rows": (jobs.window_duplicate_rows, R.DUPLICATE_ROWS_SQL),
    "distinct_release_years": (jobs.distinct_release_years, R.DISTINCT_RELEASE_YEARS_SQL),
    "audit_stage_counts": (jobs.audit_stage_counts, R.STAGE_COUNTS_SQL),
    "audit_duplicate_groups": (jobs.audit_duplicate_groups, R.DUPLICATE_GROUPS_SQL),
    "bridge_orphans": (jobs.bridge_orphans, R.BRIDGE_ORPHANS_SQL),
    "table_read_by_path": (jobs.table_read_by_path, R.SILVER_GENRE_SQL),
    "genre_pair_counts": (jobs.genre_pair_counts, R.GENRE_PAIR_COUNTS_SQL),
    "approx_top_companies": (jobs.approx_top_companies, R.TOP_COMPANIES_BY_LINKS_SQL),
    "similar_movies": (jobs.similar_movies, R.RELATED_MOVIES_SQL),
    "revenue_cube": (jobs.revenue_cube, R.REVENUE_CUBE_SQL),
    "movie_documents": (lambda spark, root: jobs.movie_documents(spark, root).drop("title", "year_release_date"),
                        R.MOVIE_DOCUMENTS_SQL),
    "sql_over_catalogue": (jobs.sql_over_catalogue, R.COMPANY_RETURN_SQL),
    "delivery_profile": (jobs.delivery_profile, R.DELIVERY_PROFILE_SQL),
    "movie_preview": (jobs.movie_preview, R.MOVIE_PREVIEW_SQL),
    "dedup_tables": (jobs.dedup_tables, R.DEDUP_TABLES_SQL),
    "load_reconciliation": (jobs.load_reconciliation, R.RECONCILIATION_SQL),
    "load_strictly": (jobs.load_strictly, R.STRICT_LOAD_SQL),
    "catalogue_tables": (jobs.catalogue_tables, R.CATALOGUE_TABLES_SQL),
    "country_total_changes": (jobs.country_total_changes, R.COUNTRY_TOTAL_CHANGES_SQL),
    "performer_careers": (jobs.performer_careers, R.PERFORMER_CAREERS_SQL),
    "release_competition": (jobs.release_competition, R.RELEASE_COMPETITION_SQL),
    "similar_casts": (jobs.similar_casts, R.SIMILAR_CASTS_SQL),
    "most_similar_casts": (jobs.most_similar_casts, R.MOST_SIMILAR_CASTS_SQL),
}

ORDERED = {"report_year_leaderboard", "distinct_release_years", "report_titles", "report_top_countries",
           "report_top_companies", "report_country_totals", "report_top_countries_per_movie",
           "report_top_companies_per_movie", "sql_over_catalogue"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    actual = rows_of(job(spark, root))
    expected = sql_rows(duck(root), sql)
    assert_same_bag(actual, expected)
    if name in ORDERED and name != "report_titles":
        assert actual == expected
    if name == "report_titles":
        titles = [r[3] for r in actual]
        assert titles == [r[3] for r in expected]
