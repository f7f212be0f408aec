"""Command line: run the report, resume a run, serve waiting runs, or run the topic job.

    python -m shelfrank report TABLES OUT [DAYS] [--run-id ID] [--as-of YYYY-MM-DD] [--database URL]
    python -m shelfrank restart TABLES OUT --run-id ID [--database URL]
    python -m shelfrank pending TABLES OUT [DAYS] --log RUN_LOG --database URL [--as-of YYYY-MM-DD]
    python -m shelfrank topics TEXT_FILES OUT [--algorithm em|online] [--topics N] [--iterations N]

TABLES is a folder of the crawl tables (Parquet), OUT a shared output folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import uuid

from shelfrank.config import ReportConfig
from shelfrank.operators import corpus, topics
from shelfrank.plans import report_runs
from shelfrank.plans.corpus_jobs import TRAINING_PARTITIONS
from shelfrank.plans.topic_report import corpus_topic_report
from shelfrank.session import build_session
from shelfrank.sources.jdbc import Database
from shelfrank.sources.text_files import read_text_lines


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="shelfrank")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="rank, enrich and store the report of every platform")
    rep.add_argument("tables")
    rep.add_argument("out")
    rep.add_argument("days", nargs="?", type=int, default=15, help="look-back in days (default 15)")
    rep.add_argument("--run-id", default=None)
    rep.add_argument("--as-of", default=None, help="report date, default today")
    res = sub.add_parser("restart", help="redo the platforms of a run that did not finish")
    res.add_argument("tables")
    res.add_argument("out")
    res.add_argument("--run-id", required=True)
    pen = sub.add_parser("pending", help="run each platform's newest waiting submission into a database")
    pen.add_argument("tables")
    pen.add_argument("out")
    pen.add_argument("days", nargs="?", type=int, default=15, help="look-back in days (default 15)")
    pen.add_argument("--log", required=True, help="run log (Parquet) with the submissions; gets the new events")
    pen.add_argument("--as-of", default=None, help="report date, default today")
    top = sub.add_parser("topics", help="prepare a text corpus and fit topics")
    top.add_argument("text_files")
    top.add_argument("out")
    top.add_argument("--algorithm", default="em")
    top.add_argument("--topics", type=int, default=topics.TOPICS)
    top.add_argument("--iterations", type=int, default=topics.ITERATIONS)
    top.add_argument("--vocab-size", type=int, default=corpus.VOCAB_SIZE)
    top.add_argument("--checkpoint-dir", default=None, help="shared folder, default spark.checkpoint.dir")
    top.add_argument("--checkpoint-interval", type=int, default=topics.CHECKPOINT_INTERVAL)
    top.add_argument("--partitions", type=int, default=TRAINING_PARTITIONS, help="parts that training works in")
    for command in (rep, res, pen):
        command.add_argument("--database", required=command is pen, help="JDBC URL of a database that gets the report")
        command.add_argument("--driver", default=None, help="JDBC driver class")
        command.add_argument("--text", default="{col}", help="how the database compares long texts, such as CAST({col} AS CHAR)")
        command.add_argument("--quote", default='"', help="the database's quote character, ` for MySQL")
    args = parser.parse_args(argv)

    spark = build_session()
    database = None
    if args.command != "topics" and args.database:
        database = Database(args.database, {"driver": args.driver} if args.driver else {}, quote=args.quote, text_expr=args.text)
    if args.command in ("report", "pending"):
        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.date.today()
    if args.command == "pending":
        cfg = ReportConfig(run_id="", as_of=as_of, look_back_days=args.days)
        report_runs.run_pending_reports(spark, args.tables, args.out, args.log, cfg, database)
    elif args.command == "report":
        cfg = ReportConfig(run_id=args.run_id or str(uuid.uuid4()), as_of=as_of, look_back_days=args.days)
        report_runs.run_report(spark, args.tables, args.out, cfg, database=database)
        print(json.dumps({"run_id": cfg.run_id, "out": args.out}))
    elif args.command == "restart":
        cfg = report_runs.stored_settings(spark, args.out, args.run_id)
        report_runs.restart_report(spark, args.tables, args.out, cfg, database)
        print(json.dumps({"run_id": cfg.run_id, "out": args.out}))
    else:
        lines = read_text_lines(spark, args.text_files)
        result = corpus_topic_report(
            spark, lines, args.out, args.algorithm, args.vocab_size, args.checkpoint_dir,
            args.topics, args.iterations, args.checkpoint_interval, args.partitions,
        )
        result.terms.write.mode("overwrite").parquet(f"{args.out}/topic_terms")
        print(json.dumps(result.summary))


if __name__ == "__main__":
    main()
