import os
import tempfile

import pytest
from pyspark.sql import functions as F

from splitstat.operators.clean import clean_plays
from splitstat.plans.full_run import analysis_tables, run_all
from splitstat.session import materialize
from splitstat.sources.plays import read_feed, read_plays
from splitstat.sources.results_csv import merge_text_parts, read_results_csv, write_results_csv


def test_results_csv_roundtrip_drops_every_stray_header(spark):
    rows = [(f"m{i % 3}", i, i / 10, i / 20, i / 5) for i in range(12)]
    df = spark.createDataFrame(rows, "metric string, n_games int, correlation double, ci_lower double, ci_upper double")
    base = tempfile.mkdtemp(prefix="csv-")
    write_results_csv(df, f"{base}/parts", parts=4)
    merge_text_parts(spark, f"{base}/parts", f"{base}/merged")
    lines = spark.read.text(f"{base}/merged")
    assert lines.where(F.col("value").startswith("metric,")).count() == 4
    back = read_results_csv(spark, f"{base}/merged", [("metric", "string"), ("n_games", "int"),
                                                       ("correlation", "double"), ("ci_lower", "double"),
                                                       ("ci_upper", "double")])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_full_run_rejects_a_wrong_schema_before_writing(spark):
    base = tempfile.mkdtemp(prefix="fullrun-")
    bad = f"{base}/bad.parquet"
    spark.range(3).withColumnRenamed("id", "game_id").write.parquet(bad)
    with pytest.raises(ValueError):
        run_all(spark, bad, f"{base}/out")
    assert not os.path.exists(f"{base}/out")


def test_full_run_writes_six_tables_and_reruns_replace(spark, sf0001):
    out = tempfile.mkdtemp(prefix="fullrun-")
    first = {r.output_name: r.rows for r in run_all(spark, f"{sf0001}/plays.parquet", out).collect()}
    first_files = set(spark.table("stability_results").inputFiles())
    second = {r.output_name: r.rows for r in run_all(spark, f"{sf0001}/plays.parquet", out).collect()}
    second_files = set(spark.table("stability_results").inputFiles())
    assert first == second
    assert (first["stability"], first["predictive"], first["opponent_adjust"]) == (56, 16, 48)
    # The tables now serve the second run; the first run's files are untouched.
    assert first_files.isdisjoint(second_files)
    assert spark.table("stability_results").count() == 56
    assert spark.table("clean_plays").count() == first["clean"]
    assert len(os.listdir(out)) == 2


def test_full_run_reads_its_tables_once_per_step(spark, sf0001):
    seen = {name: spark.sparkContext.accumulator(0) for name in ("raw", "clean", "enriched")}

    def counted(name, table):
        count = seen[name]

        def pass_on(batches):
            for batch in batches:
                count.add(batch.num_rows)
                yield batch
        return table.mapInArrow(pass_on, table.schema)

    raw = read_plays(spark, sf0001)
    tables, rows = analysis_tables(counted("raw", raw)), {"raw": raw.count()}
    name, table = next(tables)
    while name != "opponent_adjust":
        if name in ("clean", "enriched", "team_season"):
            table = materialize(table, name)
            rows[name] = table.count()
        name, table = tables.send(counted(name, table) if name in seen else table)
    # Raw plays: cleaning and results.  Clean ones: verification and enrichment.
    # Enriched ones: team seasons, team games and matchups.
    assert {name: count.value / rows[name] for name, count in seen.items()} == {"raw": 2, "clean": 2, "enriched": 3}


def test_publishing_leaves_other_tables_alone(spark, sf0001):
    spark.sql("DROP VIEW IF EXISTS team_season_stats")
    spark.range(7).write.saveAsTable("team_season_stats")
    files = spark.table("team_season_stats").inputFiles()
    with pytest.raises(ValueError, match="not published"):
        run_all(spark, f"{sf0001}/plays.parquet", tempfile.mkdtemp(prefix="fullrun-"))
    assert spark.table("team_season_stats").count() == 7 and spark.table("team_season_stats").inputFiles() == files
    spark.sql("DROP TABLE team_season_stats")


def test_csv_feed_is_read_by_column_name(spark, sf0001):
    base = tempfile.mkdtemp(prefix="csvfeed-")
    raw = read_plays(spark, sf0001)
    mixed = raw.select(F.lit("more").alias("extra"), *reversed(raw.columns))
    mixed.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{base}/plays.csv")
    clean = clean_plays(read_feed(spark, f"{base}/plays.csv"))
    expected = clean_plays(raw)
    assert clean.count() == expected.count() and clean.exceptAll(expected).count() == 0
    mixed.drop("epa").write.option("header", True).csv(f"{base}/less.csv")
    with pytest.raises(ValueError, match="epa"):
        read_feed(spark, f"{base}/less.csv")
