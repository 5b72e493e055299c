"""Broken lines and changed columns in delivered files; all files are made up for the tests."""

import os

import pytest

from reelhouse import jobs
from reelhouse.datasets import DATASETS
from reelhouse.sources.checked import column_changes, read_by_name, read_checked_lines

DAY = "2024-12-16"


def write(scratch, entry, text):
    os.makedirs(f"{scratch}/{DAY}", exist_ok=True)
    with open(f"{scratch}/{DAY}/{entry}", "w") as out:
        out.write(text)


def reasons(spark, scratch, name):
    return {r.line: r.reason for r in read_checked_lines(spark, scratch, DATASETS[name], DAY).collect()}


def test_broken_lines_are_told_from_sound_ones(spark, scratch):
    write(scratch, "movie_genre.json", '{"movieId":1,"genreId":3}\n\n{"genreId":3}\n{"movieId":1,"genreId":3\nnonsense\n'
                                       '{"movieId":"1","genreId":3}\n{"movieId":1.5,"genreId":3}\n')
    assert reasons(spark, scratch, "movie_genre") == {
        '{"movieId":1,"genreId":3}': None, '{"genreId":3}': None, '{"movieId":1,"genreId":3': "malformed",
        "nonsense": "malformed", '{"movieId":"1","genreId":3}': "bad_value", '{"movieId":1.5,"genreId":3}': "bad_value"}
    write(scratch, "movie_company", "1,2\n,\n1\n1,2,3\nx,2\n")
    assert reasons(spark, scratch, "movie_company") == {
        "1,2": None, ",": None, "1": "malformed", "1,2,3": "malformed", "x,2": "bad_value"}
    write(scratch, "genre.csv", 'genreId,genreName\n1,"a, b"\ntwo,b\n')
    assert reasons(spark, scratch, "genre") == {'1,"a, b"': None, "two,b": "bad_value"}
    with pytest.raises(ValueError):
        read_checked_lines(spark, scratch, DATASETS["movie_cast"], DAY)
    broken = jobs.load_checked_files(spark, scratch).collect()
    assert len(broken) == 4 + 3 and all(r.file.endswith((".json", "movie_company")) for r in broken)


def test_changed_columns_are_found_and_loaded(spark, scratch):
    write(scratch, "genre.csv", 'genreName,colour,genreId\nwar,red,1\nlove,,x\n,,\n')
    ds = DATASETS["genre"]
    assert sorted(column_changes(spark, scratch, ds, DAY)) == [
        ("colour", "added", None, "STRING", 1), ("genreId", "type", "BIGINT", "STRING", 1)]
    assert {tuple(r) for r in read_by_name(spark, scratch, ds, DAY).collect()} == {
        (1, "war", DAY), (None, "love", DAY), (None, None, DAY)}
    write(scratch, "movie_cast.json", '[{"movieId":1,"personId":"2","characterName":null,"genderId":0},\n'
                                      '{"movieId":3,"personId":4,"characterName":null,"genderId":1}]')
    ds = DATASETS["movie_cast"]
    assert sorted(column_changes(spark, scratch, ds, DAY)) == [
        ("castOrder", "missing", "BIGINT", None, 2), ("characterName", "missing", "STRING", None, 2),
        ("personId", "type", "BIGINT", "STRING", 1)]
    assert {tuple(r)[:2] for r in read_by_name(spark, scratch, ds, DAY).collect()} == {(1, None), (3, 4)}
    write(scratch, "movie_company", "1,2,new\n3,4,\n")
    assert column_changes(spark, scratch, DATASETS["movie_company"], DAY) == [("_c2", "added", None, "STRING", 1)]
