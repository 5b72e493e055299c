"""Master companies and related movies against plain Python on all delivered rows."""

import unicodedata
from collections import defaultdict

import pytest

from reelhouse import jobs
from reelhouse.plans.catalogue import company_master, related_movies
from tests.compare import duck
from tests.conftest import data_dir


def _masters(names, links):
    """company_id -> (master, movies), merging companies name by name."""
    group = {c: c for c, _ in names + links if c is not None}
    by_name = defaultdict(set)
    for company, name in names:
        norm = " ".join(unicodedata.normalize("NFC", name or "").casefold().split())
        if norm and company is not None:
            by_name[norm].add(company)
    changed = True
    while changed:
        changed = False
        for members in by_name.values():
            low = min(group[c] for c in members)
            for c in members:
                changed |= group[c] != low
                group[c] = low
    films = defaultdict(set)
    for company, movie in links:
        if company is not None and movie is not None:
            films[group[company]].add(movie)
    return {c: (m, len(films[m])) for c, m in group.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_company_master_on_delivered_tables(spark, folder):
    con = duck(data_dir(folder))
    names = con.execute("SELECT companyId, companyName FROM raw_production_company").fetchall()
    links = con.execute("SELECT companyId, movieId FROM raw_movie_company").fetchall()
    got = {r.company_id: (r.master_id, r.movie_count) for r in jobs.company_master(spark, data_dir(folder)).collect()}
    assert got == _masters(names, links)


def test_company_master_follows_chains_of_names(spark):
    names = [(5, "Blue Lake"), (3, " blue  LAKE "), (3, "Red Hill"), (9, "red hill"), (4, None), (6, " "), (7, "")]
    links = [(5, 1), (9, 1), (9, 2), (8, 3), (None, 4), (4, None)]
    silver = {"production_company": spark.createDataFrame([(i, n, "d") for i, n in names],
                                                          "company_id long, company_name string, file_date string"),
              "movie_company": spark.createDataFrame(links, "company_id long, movie_id long")}
    got = {r.company_id: (r.master_id, r.movie_count) for r in company_master(silver).collect()}
    assert got == _masters(names, links)
    assert got[9] == (3, 2)


def test_busy_performers_relate_movies_only_together(spark):
    # Performers 10 and 11 have 20 movies each: one alone weighs 0.05, both reach 0.1.
    cast = [(m, 10) for m in range(20)] + [(m, 11) for m in range(2)] + [(m, 11) for m in range(30, 48)]
    cast += [(100, 1), (0, 1), (100, 12), (3, 12), (3, 12), (None, 12), (4, None)]
    frame = spark.createDataFrame(cast, "movie_id long, person_id long")
    got = {(r.movie_a, r.movie_b): (r.shared, round(r.score, 9)) for r in related_movies(frame).collect()}
    assert got == {(0, 1): (2, 0.1), (3, 100): (1, 0.5)}
