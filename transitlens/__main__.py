"""Command line: ``python -m transitlens <job> <data_dir>``.

Jobs: ``land-feed`` and ``land-weather`` (write tables of the data folder from
the feed or the yearly archives that ``--source`` names), ``ingest`` (land the
raw layer), ``build-marts`` (raw layer, marts and data checks), ``checks``
(print every declared check), ``train`` (fit, compare and store the demand
models), ``score`` (score every route-day with the stored model), or ``show
<question>`` for any question of :mod:`transitlens.plans.queries`, with
``--n``, ``--route``, ``--start`` and ``--end`` where it takes them.

The analysis window and the weather station are settings of the session, such
as ``spark.transitlens.window_start`` (see :class:`transitlens.Settings`).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from transitlens.plans import demand_jobs, jobs, landing, queries

JOBS = ["land-feed", "land-weather", "ingest", "build-marts", "checks", "train", "score", "show"]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="transitlens")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("question", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--source", help="feed folder or zip, or folder of yearly weather archives")
    parser.add_argument("--stations", nargs="+", default=[], help="station codes to take from the archives")
    parameters = parser.add_argument_group("parameters of a question")
    parameters.add_argument("--n", type=int)
    parameters.add_argument("--route")
    parameters.add_argument("--start", type=dt.date.fromisoformat)
    parameters.add_argument("--end", type=dt.date.fromisoformat)
    args = parser.parse_args(argv)

    question = getattr(queries, args.question or "", None)
    given = {name: getattr(args, name) for name in ("n", "route", "start", "end") if getattr(args, name) is not None}
    if args.job == "show":
        if not inspect.isfunction(question):
            parser.error("show needs the name of a question in transitlens.plans.queries")
        unknown = given.keys() - inspect.signature(question).parameters.keys()
        if unknown:
            parser.error(f"{args.question} takes no {', '.join(sorted(unknown))}")
    if args.job.startswith("land-") and not args.source:
        parser.error(f"{args.job} needs --source")

    spark = SparkSession.builder.appName(f"transitlens {args.job}").getOrCreate()
    if args.job == "land-feed":
        landing.land_feed(spark, args.source, args.data_dir).show()
    elif args.job == "land-weather":
        print(landing.land_weather_archives(spark, args.source, args.stations, args.data_dir).count(), "station files")
    elif args.job == "ingest":
        jobs.ingest_gtfs(spark, args.data_dir).show()
        print(jobs.ingest_weather(spark, args.data_dir).count(), "hourly weather rows")
        print(jobs.ingest_population(spark, args.data_dir).count(), "population rows")
    elif args.job == "build-marts":
        jobs.build_marts(spark, args.data_dir).show()
    elif args.job == "checks":
        queries.run_quality_checks(spark, args.data_dir).show(200, truncate=False)
    elif args.job == "train":
        demand_jobs.train_demand_models_query(spark, args.data_dir).show()
    elif args.job == "score":
        print(demand_jobs.score_demand_batch_query(spark, args.data_dir).count(), "rows scored")
    else:
        question(spark, args.data_dir, **given).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
