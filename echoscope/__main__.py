"""Command line: ``python -m echoscope <job> ...`` (or through ``spark-submit``).

Jobs:

* ``detect``      run the detector for one keyword and interval and write its outputs;
* ``backfill``    score every UTC midnight in a range into a day-partitioned table;
* ``keywords``    score every tracked keyword for one interval;
* ``validate``    print the data-quality report of a graph folder;
* ``publish``     rank a saved summary, write the JSON feed and deliver it in batches;
* ``ingest``      stream arriving post files into the typed, day-partitioned posts table.
"""

from __future__ import annotations

import argparse
import importlib
from datetime import datetime

from echoscope import entrypoints as jobs
from echoscope.functions.times import as_utc
from echoscope.plans import detector, publish
from echoscope.runs import DEFAULT_AS_OF, DEFAULT_KEYWORD, TopicWindow
from echoscope.session import build_session, replace_table
from echoscope.sources.graph import read_graph
from echoscope.streaming import jobs as streams


def _time(text: str) -> datetime:
    return as_utc(text)


def _sender(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="echoscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", help="Spark master, for example local[8]; default: from spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints (spark.checkpoint.dir)")
    parser.add_argument("--shuffle-partitions", type=int, help="spark.sql.shuffle.partitions")
    sub = parser.add_subparsers(dest="job", required=True)

    detect = sub.add_parser("detect", help="run the detector and write detail, summary and hand-off")
    detect.add_argument("--graph", required=True, help="folder of the graph tables")
    detect.add_argument("--out", required=True, help="output folder of this run")
    detect.add_argument("--keyword", default=DEFAULT_KEYWORD)
    detect.add_argument("--as-of", type=_time, default=DEFAULT_AS_OF)
    detect.add_argument("--days", type=int, default=1)

    backfill = sub.add_parser("backfill", help="daily runs into a day-partitioned table")
    backfill.add_argument("--graph", required=True)
    backfill.add_argument("--out", required=True)
    backfill.add_argument("--keyword", default=DEFAULT_KEYWORD)
    backfill.add_argument("--first", type=_time, required=True)
    backfill.add_argument("--last", type=_time, required=True)
    backfill.add_argument("--recompute", action="store_true", help="rewrite days already present")

    keywords = sub.add_parser("keywords", help="score every tracked keyword")
    keywords.add_argument("--graph", required=True)
    keywords.add_argument("--out", required=True)
    keywords.add_argument("--as-of", type=_time, default=DEFAULT_AS_OF)
    keywords.add_argument("--days", type=int, default=1)

    validate = sub.add_parser("validate", help="print failing-row counts per table and check")
    validate.add_argument("--graph", required=True)

    pub = sub.add_parser("publish", help="deliver a saved summary as a ranked feed")
    pub.add_argument("--handoff", required=True, help="summary hand-off written by detect")
    pub.add_argument("--out", required=True, help="folder for the JSON feed and the receipts")
    pub.add_argument("--sender", required=True, help="module:function taking a JSON body, returning the reply")
    pub.add_argument("--batch-size", type=int, default=500)

    ingest = sub.add_parser("ingest", help="stream arriving post files into the typed table")
    ingest.add_argument("--source", required=True, help="folder where post files arrive")
    ingest.add_argument("--table", required=True, help="folder of the typed posts table (appended to)")
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions, extra_conf=extra)
    if args.job == "detect":
        window = TopicWindow(keyword=args.keyword, as_of=args.as_of, days=args.days)
        detail = detector.run_detection(spark, args.graph, args.out, window)
        print(f"{detail.count()} active accounts written under {args.out}")
    elif args.job == "backfill":
        graph = read_graph(spark, args.graph)
        table = f"{args.out.rstrip('/')}/scores"
        rows = detector.daily_backfill(spark, graph, table, args.keyword, args.first, args.last, args.recompute)
        print(f"{rows.count()} account-days in {table}")
    elif args.job == "keywords":
        scores = detector.multi_keyword_scores(read_graph(spark, args.graph), args.as_of, args.days)
        table = f"{args.out.rstrip('/')}/scores"
        replace_table(scores.write, table)
        print(f"keyword scores written to {table}")
    elif args.job == "validate":
        jobs.validate_graph(spark, args.graph).orderBy("table_name", "check_name").show(100, truncate=False)
    elif args.job == "publish":
        rows = publish.publish_feed(spark, args.handoff, args.out, _sender(args.sender), args.batch_size)
        print(f"{rows.count()} feed records delivered; receipts in {args.out}/receipts")
    elif args.job == "ingest":
        query = streams.ingest_posts(
            spark, streams.StreamSource(args.source), args.table, args.checkpoint, trigger_once=not args.continuous
        )
        if args.continuous:
            query.awaitTermination()


if __name__ == "__main__":
    main()
