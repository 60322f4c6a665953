"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m postmood archive.archive_sentiment_frame /data/tables /data/out/flagship
    python -m postmood audits.language_mix /data/tables /data/out/languages --master local[8]

The job is named ``<module>.<function>`` within ``postmood.plans``; every job
takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

import argparse
import importlib

from postmood.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m postmood", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function> in postmood.plans, e.g. audits.language_mix")
    parser.add_argument("tables_dir", help="folder holding the landed tables")
    parser.add_argument("output", help="where to write the result (Parquet, replaced if present)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"postmood.plans.{module_name}"), function_name)
    spark = build_session(args.master)
    job(spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
