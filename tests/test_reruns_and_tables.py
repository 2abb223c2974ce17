"""Second runs into the same folder, tables stored as folders, and long chains of links."""

from __future__ import annotations

from echoscope import entrypoints as jobs
from echoscope.operators.components import connected_components
from echoscope.operators.sketches import approx_top_keywords
from echoscope.plans.detector import daily_backfill
from echoscope.sources.reports import SUMMARY_SCHEMA, read_summary_csv, write_summary_csv
from golden import AS_OF, WINDOW, build_graph


def test_components_of_a_long_path_with_the_worst_numbering(spark):
    order = [0, *range(299, 0, -1)]
    links = [*zip(order[:-1], order[1:], strict=True), (500, 501), (501, 500), (501, 501), (600, 600), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(300)} | {500: 500, 501: 500, 600: 600}
    assert len(found) == 303
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_streams_read_tables_of_several_part_files(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    for table in ("posts", "post_counters"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (jobs.stream_ingest_posts, jobs.stream_latest_counters):
        assert sorted(map(str, job(spark, scratch).collect())) == sorted(map(str, job(spark, source).collect()))


def test_loading_posts_again_replaces_the_table(spark, data_root, scratch):
    jobs.load_posts(spark, f"{data_root}/sf0.01", scratch).count()
    again = jobs.load_posts(spark, f"{data_root}/sf0.001", scratch)
    assert again.count() == spark.read.parquet(f"{data_root}/sf0.001/posts.parquet").count()


def test_a_backfilled_day_that_becomes_empty_loses_its_rows_and_counts_as_done(spark, scratch):
    day = AS_OF
    path = f"{scratch}/scores"
    graph = build_graph(spark)
    assert daily_backfill(spark, graph, path, WINDOW.keyword, day, day).count() > 0
    assert daily_backfill(spark, graph, path, "#nobody-uses-this", day, day, recompute=True).count() == 0
    # The empty day is done: it is not computed again.
    assert daily_backfill(spark, graph, path, WINDOW.keyword, day, day).count() == 0


def test_summary_text_that_looks_like_the_null_mark_survives(spark, scratch):
    # Made-up names around the mark that stands for a null in the file.
    names = ["\\N", "\\", "\\\\N", "N", "", None]
    rows = [(name, *[None] * (len(SUMMARY_SCHEMA) - 1)) for name in names]
    write_summary_csv(spark.createDataFrame(rows, SUMMARY_SCHEMA), f"{scratch}/summary")
    found = [r[0] for r in read_summary_csv(spark, f"{scratch}/summary").collect()]
    assert sorted(found, key=str) == sorted(names, key=str)


def test_keyword_shares_are_exact(spark):
    links = spark.range(20000).selectExpr("id post_id", "if(id % 10 < 4, 1L, if(id % 10 < 8, 2L, 3L)) definition_id")
    shares = {r.definition_id: r.est_share for r in approx_top_keywords(links.union(links)).collect()}
    assert shares == {1: 0.4, 2: 0.4, 3: 0.2}
