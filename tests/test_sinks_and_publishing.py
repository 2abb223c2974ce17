"""Report round trips, the detection job's outputs and resumable publishing."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from echoscope.operators import feed, scoring
from echoscope.plans import detector, publish
from echoscope.sources import reports
from golden import WINDOW, build_graph

# Rows made up for the test: text with delimiters, quotes, line breaks, leading spaces and
# non-ASCII characters, nulls next to empty strings, and awkward doubles.
TRICKY_SUMMARY = [
    (" lead", "a,b", 1, "", 1, None, 'x "q"\nline2', 0.1 + 0.2, 1e308),
    (None, "é\U0001F600", 2, None, 1, "TR", "  ", None, -0.0),
    ("", "", 3, "1", 1, "", "tail ", 1.23456e-8, 5.0),
    ("\\N-like", "plain", 4, "2", 1, "de", None, 7.0, None),
]


def _same(a, b):
    def by_account(row):
        return row[2]

    return sorted(a, key=by_account) == sorted(b, key=by_account)


def test_summary_text_round_trip_keeps_nulls_and_empty_strings(spark, scratch):
    df = spark.createDataFrame(TRICKY_SUMMARY, reports.SUMMARY_SCHEMA)
    reports.write_summary_csv(df, f"{scratch}/summary")
    back = reports.read_summary_csv(spark, f"{scratch}/summary")
    assert _same([tuple(r) for r in df.collect()], [tuple(r) for r in back.collect()])


def test_empty_summary_keeps_its_header(spark, scratch):
    empty = spark.createDataFrame([], reports.SUMMARY_SCHEMA)
    reports.write_summary_csv(empty, f"{scratch}/empty")
    assert reports.read_summary_csv(spark, f"{scratch}/empty").count() == 0
    texts = [open(os.path.join(f"{scratch}/empty", f)).read() for f in os.listdir(f"{scratch}/empty") if f.endswith(".csv")]
    assert any(t.startswith("title,Image,accountId") for t in texts)


def test_json_feed_writes_explicit_nulls(spark, scratch):
    rows = [("t", None, 1, "1", 1, None, "loc", 1.5, None, 1)]
    df = spark.createDataFrame(rows, reports.FEED_SCHEMA)
    reports.write_feed_json(df, f"{scratch}/feed")
    lines = [
        line
        for f in os.listdir(f"{scratch}/feed")
        if f.endswith(".json")
        for line in open(os.path.join(f"{scratch}/feed", f))
    ]
    record = json.loads(lines[0])
    assert record["countryCode"] is None and "Image" in record and "rangeInteractive" in record
    assert [tuple(r) for r in reports.read_feed_json(spark, f"{scratch}/feed").collect()] == rows


def test_detection_run_writes_and_replaces_its_outputs(spark, scratch):
    graph = build_graph(spark)
    assert detector.run_detection(spark, graph, scratch, WINDOW).count() == 3
    assert detector.run_detection(spark, graph, scratch, WINDOW).count() == 3
    outputs = detector.DetectionOutputs.under(scratch)
    detail = reports.read_detail_report(spark, outputs.detail)
    expected = scoring.classified_accounts(graph, WINDOW)
    assert detail.exceptAll(expected).count() == 0 and expected.exceptAll(detail).count() == 0
    summary = reports.read_summary_csv(spark, outputs.summary)
    handoff = reports.read_handoff(spark, outputs.handoff)
    published = feed.score_summary(graph, WINDOW)
    for table in (summary, handoff):
        assert table.exceptAll(published).count() == 0 and published.exceptAll(table).count() == 0


def test_detection_run_with_nothing_selected_writes_empty_outputs(spark, scratch):
    from echoscope.runs import TopicWindow

    graph = build_graph(spark)
    nothing = TopicWindow(keyword="#nobody", as_of=WINDOW.as_of)
    assert detector.run_detection(spark, graph, scratch, nothing).count() == 0
    outputs = detector.DetectionOutputs.under(scratch)
    assert reports.read_summary_csv(spark, outputs.summary).count() == 0
    assert reports.read_handoff(spark, outputs.handoff).columns == reports.SUMMARY_SCHEMA.fieldNames()


def _recording_sender(folder):
    """A stand-in receiver, made up for the test: it notes every body it gets in a file."""

    def send(body: str) -> str:
        records = json.loads(body)
        with open(os.path.join(folder, uuid.uuid4().hex), "w") as note:
            note.write(body)
        if len(records) % 2:
            return "{}"
        return json.dumps({"response": {"serviceTicket": f"ticket-{records[0]['accountId']}"}})

    return send


def _sent_bodies(folder):
    return [json.loads(open(os.path.join(folder, f)).read()) for f in os.listdir(folder)]


def test_batches_are_consecutive_and_ordered(spark):
    graph = build_graph(spark)
    batches = feed.feed_batches(feed.ranked_feed(graph, WINDOW), batch_size=2).orderBy("batch_id").collect()
    assert [(b.batch_id, b.n_records, b.first_position, b.last_position) for b in batches] == [
        (1, 2, 1, 2),
        (2, 1, 3, 3),
    ]
    first = json.loads(batches[0].body)
    assert [r["accountId"] for r in first] == [3, 1]
    assert set(first[0]) == set(feed.FEED_COLS)


def test_publishing_resumes_without_resending(spark, scratch):
    graph = build_graph(spark)
    run_folder = f"{scratch}/run"
    detector.run_detection(spark, graph, run_folder, WINDOW)
    handoff = detector.DetectionOutputs.under(run_folder).handoff
    sent = f"{scratch}/sent"
    os.makedirs(sent)
    delivered = publish.publish_feed(spark, handoff, f"{scratch}/publish", _recording_sender(sent), batch_size=2)
    assert sorted((r.accountId, r.batch_id) for r in delivered.collect()) == [(1, 1), (2, 2), (3, 1)]
    assert len(_sent_bodies(sent)) == 2
    receipts = {r.batch_id: (r.n_records, r.ticket) for r in spark.read.parquet(f"{scratch}/publish/receipts").collect()}
    assert receipts == {1: (2, "ticket-3"), 2: (1, None)}
    publish.publish_feed(spark, handoff, f"{scratch}/publish", _recording_sender(sent), batch_size=2)
    assert len(_sent_bodies(sent)) == 2
    assert spark.read.parquet(f"{scratch}/publish/receipts").count() == 2


def test_publishing_finishes_a_partial_delivery(spark, scratch):
    graph = build_graph(spark)
    batches = feed.feed_batches(feed.ranked_feed(graph, WINDOW), batch_size=1)
    sent = f"{scratch}/sent"
    os.makedirs(sent)
    receipts = f"{scratch}/receipts"
    publish.deliver_batches(spark, batches.where("batch_id = 2"), _recording_sender(sent), receipts)
    publish.deliver_batches(spark, batches, _recording_sender(sent), receipts)
    ids = sorted(r.batch_id for r in spark.read.parquet(receipts).collect())
    assert ids == [1, 2, 3]
    assert sorted(json.dumps(b) for b in _sent_bodies(sent)) == sorted(
        json.dumps(json.loads(r.body)) for r in batches.collect()
    )


@pytest.mark.parametrize("swap", [True, False])
def test_summary_names_follow_the_swap_option(spark, swap):
    graph = build_graph(spark)
    rows = {r.accountId: r for r in feed.score_summary(graph, WINDOW, swap_scores=swap).collect()}
    detail = {r.account_id: r for r in scoring.classified_accounts(graph, WINDOW).collect()}
    for account, row in rows.items():
        effective = detail[account].scaled_interactivity if swap else detail[account].scaled_effectivity
        assert row.rangeEffective == effective


def test_payload_bodies_read_back_as_feed_records(spark, scratch):
    graph = build_graph(spark)
    ranked = feed.ranked_feed(graph, WINDOW)
    batches = feed.feed_batches(ranked, batch_size=2).collect()
    os.makedirs(f"{scratch}/bodies")
    for batch in batches:
        with open(f"{scratch}/bodies/{batch.batch_id}.json", "w") as out:
            out.write(batch.body)
    back = reports.read_feed_json(spark, f"{scratch}/bodies", array_files=True).drop("position")
    assert back.exceptAll(ranked.drop("position")).count() == 0 and back.count() == 3


def test_views_answer_sql(spark):
    from echoscope.operators import views
    from echoscope.operators.reach import retweet_edge_listing

    graph = build_graph(spark)
    stats = views.population_stats_sql(spark, graph, WINDOW).collect()[0]
    assert stats.population == 5 and stats.active == 3
    assert spark.sql("SELECT count(*) AS n FROM classified_accounts").collect()[0].n == 3
    rows = retweet_edge_listing(graph, WINDOW).orderBy("position").collect()
    names = [(r.user_name, -r.original_id) for r in rows]
    assert names == sorted(names)


def test_writers_refuse_to_replace_a_folder_they_did_not_write(spark, scratch):
    os.makedirs(f"{scratch}/precious")
    with open(f"{scratch}/precious/notes.txt", "w") as note:
        note.write("not a table")  # made up for the test: a folder the library must not touch
    df = spark.createDataFrame(TRICKY_SUMMARY, reports.SUMMARY_SCHEMA)
    with pytest.raises(FileExistsError):
        reports.write_summary_csv(df, f"{scratch}/precious")
    assert os.path.exists(f"{scratch}/precious/notes.txt")
    reports.write_summary_csv(df, f"{scratch}/summary")
    reports.write_summary_csv(df, f"{scratch}/summary")  # an earlier table of ours is replaced
    assert reports.read_summary_csv(spark, f"{scratch}/summary").count() == len(TRICKY_SUMMARY)


def test_a_failed_delivery_job_does_not_resend_what_it_sent(spark, scratch):
    graph = build_graph(spark)
    batches = feed.feed_batches(feed.ranked_feed(graph, WINDOW), batch_size=1)
    sent = f"{scratch}/sent"
    os.makedirs(sent)
    record = _recording_sender(sent)

    def failing_on_third(body: str) -> str:
        # made up for the test: the receiving side breaks on the third batch
        if json.loads(body)[0]["accountId"] == 2:
            raise ConnectionError("receiver unavailable")
        return record(body)

    receipts = f"{scratch}/receipts"
    with pytest.raises(Exception):
        publish.deliver_batches(spark, batches, failing_on_third, receipts)
    delivered_before = len(_sent_bodies(sent))
    assert delivered_before < 3
    publish.deliver_batches(spark, batches, record, receipts)
    # across both attempts every batch was delivered exactly once
    bodies = sorted(json.dumps(b) for b in _sent_bodies(sent))
    assert bodies == sorted(json.dumps(json.loads(r.body)) for r in batches.collect())
    assert sorted(r.batch_id for r in spark.read.parquet(receipts).collect()) == [1, 2, 3]


def test_a_restart_with_another_batch_size_sends_every_record_once(spark, scratch):
    graph = build_graph(spark)
    detector.run_detection(spark, graph, f"{scratch}/run", WINDOW)
    handoff = detector.DetectionOutputs.under(f"{scratch}/run").handoff
    sent = f"{scratch}/sent"
    os.makedirs(sent)
    record = _recording_sender(sent)

    def failing_on_third(body: str) -> str:
        # made up for the test: the receiving side breaks on one account
        if json.loads(body)[0]["accountId"] == 2:
            raise ConnectionError("receiver unavailable")
        return record(body)

    with pytest.raises(Exception):
        publish.publish_feed(spark, handoff, f"{scratch}/publish", failing_on_third, batch_size=1)
    rows = publish.publish_feed(spark, handoff, f"{scratch}/publish", record, batch_size=3).collect()
    assert sorted((r.position, r.batch_id) for r in rows) == [(1, 1), (2, 2), (3, 3)]
    assert sorted(r["accountId"] for body in _sent_bodies(sent) for r in body) == [1, 2, 3]
    receipts = spark.read.parquet(f"{scratch}/publish/receipts").collect()
    assert sorted((r.batch_id, r.n_records) for r in receipts) == [(1, 1), (2, 1), (3, 1)]


def test_a_second_handoff_into_the_same_folder_is_sent(spark, scratch):
    sent = f"{scratch}/sent"
    os.makedirs(sent)
    for day, account in enumerate((11, 12)):
        # made up for the test: one account a day
        row = ("name", None, account, "1", 1, "de", "", 0.5, 0.25)
        reports.write_handoff(spark.createDataFrame([row], reports.SUMMARY_SCHEMA), f"{scratch}/handoff")
        rows = publish.publish_feed(spark, f"{scratch}/handoff", f"{scratch}/publish", _recording_sender(sent))
        assert [r.accountId for r in rows.collect()] == [account]
        assert len(_sent_bodies(sent)) == day + 1
    assert spark.read.parquet(f"{scratch}/publish/receipts").count() == 2


def test_places_are_spelled_for_the_storage_that_spark_uses(spark):
    assert publish.arrow_uri(publish.shared_uri(spark, "/data/x")) == "file:///data/x"
    assert publish.arrow_uri("s3a://bucket/x") == "s3://bucket/x"
    assert publish.arrow_uri("hdfs://names/x") == "hdfs://names/x"
