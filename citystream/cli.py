"""Command line: run a batch job over captured tables, or start a streaming job.

Batch::

    python -m citystream batch ward_energy_summary --data /path/to/tables --out /path/out.parquet

Streaming (captured folders per topic, or Kafka)::

    python -m citystream stream incident_engine --input /captures --output /feeds \\
        --checkpoints /shared/ckpt [--kafka host:9092] [--threshold wait_s=180] [--available-now]
"""

from __future__ import annotations

import argparse
import inspect

from citystream.operators.dashboard import load_dashboard
from citystream.plans import batch
from citystream.schemas import ROUTE_SCHEDULE_SCHEMA
from citystream.session import get_session
from citystream.streaming import jobs


def _batch_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(batch, inspect.isfunction)
        if fn.__module__ == batch.__name__ and not name.startswith("_")
    }


def _thresholds(items: list[str]) -> dict[str, float]:
    out = {}
    for item in items:
        key, _, value = item.partition("=")
        out[key] = float(value)
    return out


def _names(items: list[str]) -> dict[str, str]:
    return dict(item.split("=", 1) for item in items)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="citystream", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="mode", required=True)

    b = sub.add_parser("batch", help="run a batch job and write its rows as Parquet")
    b.add_argument("job", choices=sorted(_batch_jobs()))
    b.add_argument("--data", required=True, help="folder with <table>.parquet inputs")
    b.add_argument("--out", required=True, help="output Parquet path")
    b.add_argument("--master", default=None)

    d = sub.add_parser("dashboard", help="load the days of captured tables into the dashboard table")
    d.add_argument("--data", required=True, help="folder with <table>.parquet inputs")
    d.add_argument("--out", required=True, help="path of the dashboard table; its other days stay")
    d.add_argument("--master", default=None)

    s = sub.add_parser("stream", help="start a streaming job and wait for it")
    s.add_argument("job", choices=sorted([*jobs.JOBS, "health_advisories", "enriched_gps", "live_schedule_enrichment"]))
    s.add_argument("--input", help="folder with one capture folder per topic table")
    s.add_argument("--kafka", help="Kafka bootstrap servers (instead of --input)")
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoints", required=True, help="shared folder for checkpoints")
    s.add_argument("--zone-profile-csv", help="zone profile CSV (health_advisories)")
    s.add_argument("--route-schedule", help="route schedule Parquet (enriched_gps), or the folder that its versions are written to (live_schedule_enrichment)")
    s.add_argument("--topic", action="append", default=[], help="feed=topic to read it from, repeatable")
    s.add_argument("--output-topic", action="append", default=[], help="built-in name=topic to write, repeatable")
    s.add_argument("--starting-offsets", default=None, help="Kafka start; each job has its own default")
    s.add_argument("--trigger", default=None, help="processing-time trigger, e.g. '10 seconds'")
    s.add_argument("--query-trigger", action="append", default=[], help="query=interval for one query of the job, repeatable")
    s.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    s.add_argument("--threshold", action="append", default=[], help="name=value, repeatable")
    s.add_argument("--sink-profile", choices=["durable", "throughput"], default="durable")
    s.add_argument("--master", default=None)

    args = parser.parse_args(argv)
    spark = get_session(app_name=f"citystream-{getattr(args, 'job', args.mode)}", master=args.master)
    if args.mode == "dashboard":
        load_dashboard(batch.zone_dashboard(spark, args.data), args.out)
        return
    if args.mode == "batch":
        _batch_jobs()[args.job](spark, args.data).write.mode("overwrite").parquet(args.out)
        return

    settings = jobs.Settings(
        input=args.input,
        kafka_servers=args.kafka,
        output=args.output,
        checkpoints=args.checkpoints,
        topics=_names(args.topic),
        output_topics=_names(args.output_topic),
        starting_offsets=args.starting_offsets,
        trigger=args.trigger,
        triggers=_names(args.query_trigger),
        available_now=args.available_now,
        thresholds=_thresholds(args.threshold),
        sink_profile=args.sink_profile,
    )
    if args.job == "health_advisories":
        queries = jobs.health_advisories(spark, settings, args.zone_profile_csv)
    elif args.job == "enriched_gps":
        queries = jobs.enriched_gps(spark, settings, spark.read.parquet(args.route_schedule))
    elif args.job == "live_schedule_enrichment":
        versions = spark.readStream.schema(ROUTE_SCHEDULE_SCHEMA).parquet(args.route_schedule)
        queries = jobs.live_schedule_enrichment(spark, settings, versions)
    else:
        queries = jobs.JOBS[args.job](spark, settings)
    # The queries of a job run independently; stop when any of them stops, so a
    # failure is not hidden behind the others.
    while any(q.isActive for q in queries):
        spark.streams.awaitAnyTermination()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
        spark.streams.resetTerminated()


if __name__ == "__main__":
    main()
