"""Run a stream continuously, or drain what is available, with state kept under a stable folder.

    python -m shoplens.streaming.run dashboard --source /data/adlog --root /shared/dashboard
    python -m shoplens.streaming.run fraud --source /data/adlog --blocked /data/shop --root /shared/fraud
    python -m shoplens.streaming.run advertisers --source /data/adlog --ads /data/shop --root /shared/advertisers
    python -m shoplens.streaming.run ingest --source /data/adlog --root /shared/ingest --once
    python -m shoplens.streaming.run dashboard --source /data/adlog --root /shared/dashboard --redis cache:6379

``--source`` is a folder of ad-log Parquet files, or ``kafka://<servers>/<topic>``.
Restarting with the same ``--root`` resumes from the checkpoint.
"""

from __future__ import annotations

import argparse
import sys

from shoplens import schemas
from shoplens.session import build_session
from shoplens.sources import tables
from shoplens.sources.adlog_stream import KafkaTopic, ad_log_stream, table_stream
from shoplens.sources.serving import RedisServing
from shoplens.streaming.advertisers import AdvertiserDashboard
from shoplens.streaming.dashboard import AdDashboard
from shoplens.streaming.fraud import ClickFraudStream
from shoplens.streaming.ingest import AdLogIngest
from shoplens.streaming.visits import LiveVisits


def parse_source(text: str):
    """A Parquet folder, or ``kafka://<bootstrap servers>/<topic>``."""
    if text.startswith("kafka://"):
        servers, _, topic = text[len("kafka://"):].partition("/")
        return KafkaTopic(servers, topic or "adslog")
    return text


def parse_redis(text: str) -> RedisServing:
    """``host`` or ``host:port``."""
    host, _, port = text.partition(":")
    return RedisServing(host, int(port or 6379))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens.streaming.run", description=__doc__.splitlines()[0])
    parser.add_argument("stream", choices=["dashboard", "fraud", "visits", "advertisers", "ingest"])
    parser.add_argument("--source", required=True, help="ad-log Parquet folder or kafka://servers/topic")
    parser.add_argument("--root", required=True, help="shared folder for this stream's checkpoint and state")
    parser.add_argument("--blocked", help="folder holding blocked_user.parquet (fraud stream)")
    parser.add_argument("--ads", help="folder holding ad_dim.parquet (advertisers stream)")
    parser.add_argument("--redis", help="host:port of a Redis store to serve from, instead of tables under the root")
    parser.add_argument("--trigger", default="5 seconds", help="micro-batch interval")
    parser.add_argument("--max-per-trigger", type=int, help="offsets (Kafka) or files per micro-batch")
    parser.add_argument("--once", action="store_true", help="drain what is available, then stop")
    parser.add_argument("--master", help="Spark master; taken from spark-submit when omitted")
    args = parser.parse_args(argv)

    spark = build_session(f"shoplens-{args.stream}", master=args.master)
    source = parse_source(args.source)

    def raw():
        return ad_log_stream(spark, source, args.max_per_trigger)

    options = {"available_now": args.once, "processing_time": args.trigger}
    store = parse_redis(args.redis) if args.redis else None
    if args.stream == "dashboard":
        queries = [AdDashboard(spark, args.root, store=store).start(raw(), **options)]
    elif args.stream == "fraud":
        if not args.blocked:
            parser.error("the fraud stream needs --blocked")
        blocked = table_stream(spark, tables.table_path(args.blocked, "blocked_user"), schemas.BLOCKED_USER)
        job = ClickFraudStream(spark, args.root, blocked, store=store)
        queries = [job.start(raw(), **options), job.start_filter(raw(), **options)]
    elif args.stream == "visits":
        queries = [LiveVisits(spark, args.root, store=store).start(raw(), **options)]
    elif args.stream == "advertisers":
        if not args.ads:
            parser.error("the advertisers stream needs --ads")
        queries = [AdvertiserDashboard(spark, args.root, tables.registered_ads(spark, args.ads), store=store).start(raw(), **options)]
    else:
        ingest = AdLogIngest(spark, args.root)
        queries = [ingest.start_clicks(raw(), args.once, args.trigger),
                   ingest.start_rejects(raw(), args.once, args.trigger)]
    for query in queries:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
