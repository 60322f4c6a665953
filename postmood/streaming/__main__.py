"""Start a stream and keep it running until it is stopped.

    python -m postmood.streaming live /data/tables /data/out --config-id 3 --landing /data/landing/statuses
    python -m postmood.streaming topic /data/tables /data/out --config-id 2 --brokers host:9092

Keywords and topic come from the tracking setting, the training corpus from the
tables folder.  The model is loaded from the output folder, or trained and saved there
on the first start.  Sinks and checkpoint of each setting lie there too, so a
restart goes on where the last run stopped.  On SIGTERM or Ctrl-C the stream
finishes its micro-batch and ends.
"""

from __future__ import annotations

import argparse

from postmood.plans.common import DEFAULT_CONFIG_ID
from postmood.plans.configured import STREAMS, ConfiguredStream
from postmood.session import build_session
from postmood.streaming.live import LIVE_TRIGGER
from postmood.streaming.runner import run_to_completion, run_until_stopped
from postmood.streaming.topic import TOPIC_TRIGGER


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m postmood.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("stream", choices=STREAMS)
    parser.add_argument("tables_dir", help="folder holding the settings and corpus tables")
    parser.add_argument("output", help="folder for the model, the sinks and the checkpoints")
    parser.add_argument("--config-id", type=int, default=DEFAULT_CONFIG_ID, help="tracking setting to run")
    parser.add_argument("--landing", help="folder where statuses or topic records land as Parquet files; "
                                          "default: the table in the tables folder")
    parser.add_argument("--brokers", help="message brokers of the topic, instead of --landing")
    parser.add_argument("--topic", help="read this topic instead of the setting's")
    parser.add_argument("--index", help="also send batches to this search index, e.g. tweets/tweet")
    parser.add_argument("--index-option", action="append", default=[], metavar="KEY=VALUE",
                        help="setting of the index connector, e.g. es.nodes=host")
    parser.add_argument("--lenient", action="store_true", help="read landed fields of another type than declared as null")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    stream = ConfiguredStream(args.stream, args.config_id, args.tables_dir, args.output, args.landing, args.brokers, args.topic,
                              args.index, dict(o.split("=", 1) for o in args.index_option), args.lenient)
    spark = build_session(args.master)
    try:
        query = stream.start(spark, None if args.once else LIVE_TRIGGER if args.stream == "live" else TOPIC_TRIGGER)
    except ValueError as err:
        parser.error(str(err))
    run_to_completion(query) if args.once else run_until_stopped(query)


if __name__ == "__main__":
    main()
