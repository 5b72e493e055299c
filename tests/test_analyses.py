"""Analyses checked against brute-force pandas versions on the odd-rows tables."""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pytest
import regex

from reelhouse import jobs
from reelhouse.plans import analyses
from reelhouse.plans.silver import Silver
from reelhouse.sources import read_raw
from tests.conftest import data_dir

ODD = data_dir("odd")


def silver_pd(spark, name):
    return Silver.derived(spark, ODD)[name].toPandas()


def test_movies_current_takes_latest_delivery(spark):
    got = jobs.movies_current(spark, ODD).toPandas()
    movies = silver_pd(spark, "movies")
    movies = movies[movies.movie_id.notna()]
    latest = movies.groupby("movie_id").file_date.max()
    assert len(got) == len(latest)
    assert got.movie_id.is_unique
    assert (got.set_index("movie_id").file_date == latest.reindex(got.movie_id).values).all()


def test_change_status_against_previous_delivery(spark):
    got = {(r.file_date, r.movie_id): r.status for r in jobs.movie_batch_changes(spark, ODD).collect()}
    movies = silver_pd(spark, "movies")
    movies = movies[movies.movie_id.notna()]
    cols = ["title", "budget", "popularity", "release_date", "revenue", "duration_time",
            "movie_status", "tag_line", "vote_average", "vote_count", "year_release_date"]
    versions = defaultdict(dict)
    for row in movies.itertuples():
        key = tuple(None if v != v else v for v in (getattr(row, c) for c in cols))
        versions[row.movie_id].setdefault(row.file_date, set()).add(key)
    for movie, by_date in versions.items():
        dates = sorted(by_date)
        for i, d in enumerate(dates):
            status = got[(d, movie)]
            if i == 0:
                assert status == "new"
            elif len(by_date[d]) == 1 and len(by_date[dates[i - 1]]) == 1:
                same = by_date[d] == by_date[dates[i - 1]]
                assert status == ("unchanged" if same else "changed"), (movie, d)


def test_country_history_versions(spark):
    got = jobs.country_name_history(spark, ODD).toPandas()
    country = silver_pd(spark, "country")
    country = country[country.country_id.notna()]
    for cid, group in country.groupby("country_id"):
        names = {}
        for d, g in group.groupby("file_date"):
            names[d] = set(None if v != v else v for v in g.country_name)
        dates = sorted(names)
        if any(len(names[d]) > 1 for d in dates):
            continue
        starts = [d for i, d in enumerate(dates) if i == 0 or names[d] != names[dates[i - 1]]]
        mine = got[got.country_id == cid].sort_values("valid_from")
        assert list(mine.valid_from) == starts
        assert list(mine.is_current) == [False] * (len(starts) - 1) + [True]


def test_duplicate_titles_brute_force(spark):
    got = {(r.norm_title, r.year_release_date): (r.movie_count, r.first_movie_id)
           for r in jobs.duplicate_titles(spark, ODD).collect()}
    current = jobs.movies_current(spark, ODD).toPandas()
    groups = defaultdict(set)
    for r in current.itertuples():
        if r.title is None or r.year_release_date != r.year_release_date:
            continue
        norm = " ".join(unicodedata.normalize("NFC", r.title).casefold().split())
        groups[(norm, int(r.year_release_date))].add(r.movie_id)
    expected = {k: (len(v), min(v)) for k, v in groups.items() if len(v) >= 2}
    assert got == expected


def test_overview_terms_brute_force(spark):
    got = {r.term: (r.movie_count, r.occurrences) for r in jobs.overview_term_counts(spark, ODD).collect()}
    raw = spark.read.parquet(ODD + "/raw_movie.parquet").select("movieId", "overview").toPandas()
    pairs = {(m, o) for m, o in zip(raw.movieId, raw.overview) if m == m and o is not None}
    movies, occ = defaultdict(set), Counter()
    for m, o in pairs:
        for t in regex.split(r"[^\p{L}\p{Nd}]+", unicodedata.normalize("NFC", o).casefold()):
            if t:
                movies[t].add(m)
                occ[t] += 1
    assert got == {t: (len(movies[t]), occ[t]) for t in movies}


def test_genre_pairs_brute_force(spark):
    got = {(r.genre_a, r.genre_b): r.movie_count for r in jobs.genre_pair_counts(spark, ODD).collect()}
    current = set(jobs.movies_current(spark, ODD).toPandas().movie_id)
    known = set(silver_pd(spark, "genre").genre_id.dropna())
    links = silver_pd(spark, "movie_genre")
    sets = defaultdict(set)
    for m, g in zip(links.movie_id, links.genre_id):
        if m in current and g in known:
            sets[m].add(g)
    expected = Counter()
    for gs in sets.values():
        gs = sorted(gs)
        for i in range(len(gs)):
            for j in range(i + 1, len(gs)):
                expected[(gs[i], gs[j])] += 1
    assert got == dict(expected)


def test_approximate_counts_within_bounds(spark):
    got = {r.year_release_date: (r.performers, r.movie_count)
           for r in jobs.approx_distinct_performers_by_year(spark, ODD).collect()}
    current = jobs.movies_current(spark, ODD).toPandas()[["movie_id", "year_release_date"]]
    cast = silver_pd(spark, "movie_cast")
    cast = cast[cast.person_id.notna()]
    joined = cast.merge(current, on="movie_id")
    for year, g in joined.groupby(joined.year_release_date.fillna(-1)):
        key = None if year == -1 else int(year)
        performers, movies = got[key]
        exact = g.person_id.nunique()
        assert abs(performers - exact) <= 0.05 * exact
        assert movies == g.movie_id.nunique()


def test_person_filmography_brute_force(spark):
    got = {r.person_id: (r.name, r.movie_count) for r in jobs.person_filmography(spark, ODD).collect()}
    cast = silver_pd(spark, "movie_cast")
    cast = cast[cast.person_id.notna() & cast.movie_id.notna()]
    counts = cast.groupby("person_id").movie_id.nunique()
    assert {k: v[1] for k, v in got.items()} == {int(k): int(v) for k, v in counts.items()}


def test_cast_size_brute_force(spark):
    got = {r.movie_id: (r.year_release_date, r.cast_size) for r in jobs.cast_size_per_movie(spark, ODD).collect()}
    movies = silver_pd(spark, "movies")
    movies = movies[movies.movie_id.notna()]
    latest = movies.groupby("movie_id").file_date.max()
    cast = silver_pd(spark, "movie_cast")
    sizes = cast[cast.person_id.notna()].groupby("movie_id").person_id.nunique()
    assert set(got) == set(int(m) for m in latest.index)
    for movie, (year, size) in got.items():
        assert size == int(sizes.get(movie, 0))
        rows = movies[(movies.movie_id == movie) & (movies.file_date == latest[movie])]
        years = set(None if y != y else int(y) for y in rows.year_release_date)
        assert year in years


def latest_rows(spark, name, key):
    """Every key's raw rows in its latest delivery."""
    rows = [r for r in read_raw(spark, ODD, name).collect() if r[key] is not None]
    last = {}
    for r in rows:
        last[r[key]] = max(last.get(r[key], ""), r.file_date)
    found = defaultdict(list)
    for r in rows:
        if r.file_date == last[r[key]]:
            found[r[key]].append(r)
    return found


def number(text):
    """A text as a number, or None: blanks, signs alone and words are none."""
    return float(text) if text is not None and regex.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else None


def test_yearly_summary_adds_up_current_movies(spark):
    groups = defaultdict(list)
    for r in jobs.movies_current(spark, ODD).collect():
        groups[r.year_release_date].append(r)

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    got = {r.year_release_date: r for r in jobs.yearly_release_summary(spark, ODD).collect()}
    assert set(got) == set(groups)
    for year, rows in groups.items():
        assert got[year].movie_count == len(rows)
        assert got[year].total_budget == total(r.budget for r in rows)
        assert got[year].total_revenue == pytest.approx(total(number(r.revenue) for r in rows))


def test_language_roles_name_each_language_and_role(spark):
    languages, roles = latest_rows(spark, "language", "languageId"), latest_rows(spark, "language_role", "roleId")
    links = {(r.movieId, r.languageId, r.languageRoleId) for r in read_raw(spark, ODD, "movie_language").collect()
             if r.movieId is not None and r.languageId is not None}
    got = jobs.movie_language_roles(spark, ODD).collect()
    assert len(got) == len(links) and {(r.movie_id, r.language_id, r.role_id) for r in got} == links
    for r in got:
        assert r.language_name in ([x.languageName for x in languages[r.language_id]]
                                   if r.language_id in languages else [None])
        assert r.role_name in ([x.languageRole for x in roles[r.role_id]] if r.role_id in roles else [None])


def test_quarantine_names_the_first_failing_check(spark):
    def reason(r):
        if r.movieId is None:
            return "missing_id"
        if r.budget is not None and not (regex.fullmatch(r"[+-]?\d+", r.budget) and -2**31 <= int(r.budget) < 2**31):
            return "bad_budget"
        if r.revenue is not None and number(r.revenue) is None:
            return "bad_revenue"
        if r.releaseDate is not None:
            try:
                good = datetime.strptime(r.releaseDate, "%Y-%m-%d").strftime("%Y-%m-%d") == r.releaseDate
            except ValueError:
                good = False
            return None if good else "bad_release_date"
        return None

    want = Counter((r.movieId, r.file_date, reason(r)) for r in read_raw(spark, ODD, "movie").collect())
    assert Counter(map(tuple, jobs.movie_quarantine(spark, ODD).collect())) == want


def movie_genres(spark, file_date=None):
    """(movie, genre name) links of one delivery or of all, with the names of every delivery."""
    names = defaultdict(set)
    for r in read_raw(spark, ODD, "genre").collect():
        names[r.genreId].add(r.genreName)
    return {(r.movieId, name) for r in read_raw(spark, ODD, "movie_genre").collect()
            if r.movieId is not None and r.genreId is not None and file_date in (None, r.file_date)
            for name in names[r.genreId]}


def test_genre_sample_holds_a_movie_of_the_latest_delivery(spark):
    want = {}
    movies = Silver.derived(spark, ODD)["movies"].where("year_release_date >= 2015").collect()
    for file_date in sorted({r.file_date for r in movies}):
        genres = defaultdict(set)
        for movie, name in movie_genres(spark, file_date):
            genres[movie].add(name)
        groups = defaultdict(set)
        for r in movies:
            if r.file_date == file_date:
                for name in genres[r.movie_id]:
                    groups[r.year_release_date, name].add((r.budget, r.revenue, file_date))
        want |= groups
    got = jobs.gold_genre_sample(spark, ODD).collect()
    assert len(got) == len(want) and {(r.year_release_date, r.genre_name) for r in got} == set(want)
    for r in got:
        assert (r.budget, r.revenue, str(r.create_date)) in want[r.year_release_date, r.genre_name]


def test_revenue_quantiles_have_nearly_the_right_rank(spark):
    revenue = {r.movie_id: number(r.revenue) for r in jobs.movies_current(spark, ODD).collect()}
    by_genre = defaultdict(list)
    for movie, name in movie_genres(spark):
        if (revenue.get(movie) or 0) > 0:
            by_genre[name].append(revenue[movie])
    got = {r.genre_name: r for r in jobs.approx_revenue_quantiles_by_genre(spark, ODD).collect()}
    assert set(got) == set(by_genre)
    for name, values in by_genre.items():
        values.sort()
        assert got[name].movie_count == len(values)
        for share, found in ((0.5, got[name].p50), (0.9, got[name].p90)):
            low, high = bisect_left(values, found), bisect_right(values, found)
            assert found in values
            assert low <= (share + 0.01) * len(values) and high + 1 >= (share - 0.01) * len(values)


def test_every_current_movie_is_in_one_cluster(spark):
    got = jobs.movie_clusters(spark, ODD, k=4).toPandas()
    assert sorted(got.movie_id) == sorted(r.movie_id for r in jobs.movies_current(spark, ODD).collect())
    assert 2 <= got.iloc[:, 1].nunique() <= 4


def test_overview_terms_are_grouped_without_their_movies(spark):
    # Made-up overviews: one delivered twice, one corrected, one empty.
    rows = [(1, "Night, night river"), (1, "Night, night river"), (1, "river"), (2, "NIGHT"), (3, ""), (None, "river")]
    counts = analyses.overview_term_counts(spark.createDataFrame(rows, "movieId long, overview string"))
    assert {tuple(r) for r in counts.collect()} == {("night", 2, 3), ("river", 1, 2)}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(term#" in plan and not re.search(r"hashpartitioning\(term#\d+, movieId", plan)
