"""Run one named job and write its result as Parquet.

    python -m cinelake JOB TABLES_DIR OUT_DIR [--master local[8]] [--param name=value ...]

JOB is the name of a job in ``cinelake.plans`` (for example ``avg_rating_by_year``
or ``etl_incremental_load``). OUT_DIR must not exist yet.
"""

from __future__ import annotations

import argparse
import ast

from cinelake.plans import analytics, approximate, ingest, learning, loads, lookups

JOB_MODULES = (analytics, ingest, lookups, loads, approximate, learning)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name}")


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cinelake", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--param", action="append", default=[], help="keyword parameter as name=value")
    args = parser.parse_args(argv)

    from cinelake.session import build_session

    spark = build_session(args.master) if args.master else build_session()
    params = dict(p.split("=", 1) for p in args.param)
    job = find_job(args.job)
    job(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()}).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
