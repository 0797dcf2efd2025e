"""Reading CSV downloads whose files differ; all lines are made up for the tests."""

import pytest

from splitstat.plans import cleaning
from splitstat.schema import CLEAN_COLUMNS
from splitstat.sources.plays_csv import read_plays_csv

FIRST = '''game_id,season,week,season_type,posteam,defteam,pass,rush,epa,success,interception,fumble_lost,qb_dropback,vegas_wp,wp,wpa,desc
"2024_01_AAA_BBB",2024,1,"REG"," aaa ","BBB","1","0","0.5","1","0",NA,"1","0.4","0.5","0.01","A ""quoted"", text \\ with é"
"2024_01_AAA_BBB",2024,1,"REG","BBB","AAA","0","1","-0.25","0","0","0","0",NA,"0.5","","line one
line two, ""still"" text"
"2024_01_AAA_BBB",2024,1,"REG",NA,"AAA","0","1","-0.25","0","0","0","0",NA,"0.5","",NA
'''
SECOND = '''﻿wpa,"epa",wp,vegas_wp,qb_dropback,fumble_lost,interception,success,rush,pass,defteam,posteam,season_type,week,season,game_id,epa.x,note,note\r
0.02,1.5,0.6,0.7,1,0,1,1,0,1,CCC,DDD,REG,2,2023,2023_02_CCC_DDD,9,x,y\r
'''
EXPECTED = [
    ("2023_02_CCC_DDD", 2023, 2, "DDD", "CCC", 1, 0, 1.5, 1, 1, 0, 1, 0.7, 0.6, 0.02),
    ("2024_01_AAA_BBB", 2024, 1, " aaa ", "BBB", 1, 0, 0.5, 1, 0, None, 1, 0.4, 0.5, 0.01),
    ("2024_01_AAA_BBB", 2024, 1, "BBB", "AAA", 0, 1, -0.25, 0, 0, 0, 0, None, 0.5, None),
]


@pytest.fixture
def folder(tmp_path):
    own = tmp_path / "a b%20c"
    own.mkdir()
    (own / "one.csv").write_text(FIRST, newline="")
    (own / "two.csv").write_text(SECOND, newline="")
    return own


def rows(df):
    return sorted(tuple(r) for r in df.select(CLEAN_COLUMNS).collect())


def test_columns_are_found_by_each_files_header(spark, folder):
    assert rows(cleaning.clean_csv_feed(spark, str(folder))) == sorted(EXPECTED, key=lambda r: r[:4])


def test_text_keeps_quotes_and_line_breaks(spark, folder):
    texts = [r.desc for r in read_plays_csv(spark, str(folder / "one.csv"), ["desc"]).collect()]
    assert texts == ['A "quoted", text \\ with é', 'line one\nline two, "still" text', "NA"]


def test_missing_column_is_named_and_earlier_output_stays(spark, folder):
    cleaning.clean_csv_feed(spark, str(folder))
    (folder / "three.csv").write_text("game_id,season\nx,2024\n")
    with pytest.raises(ValueError, match=r"three.csv lacks the columns .*'wpa'"):
        cleaning.clean_csv_feed(spark, str(folder))
    assert rows(spark.table("clean_plays")) == sorted(EXPECTED, key=lambda r: r[:4])


def test_long_file_without_line_breaks_is_split(spark, tmp_path):
    header, line = SECOND.removeprefix("﻿").replace("\r", "").splitlines()
    (tmp_path / "long.csv").write_text("\n".join([header, *[line] * 20_000]))
    small = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        plays = read_plays_csv(spark, str(tmp_path / "long.csv"), CLEAN_COLUMNS)
        assert plays.rdd.getNumPartitions() > 4 and plays.where("epa = '1.5'").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", small)
