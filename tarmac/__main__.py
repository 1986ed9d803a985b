"""Command line: print an airline ranking.

    python -m tarmac FOLDER [--csv] [--mode 0|1|2] [--flight-file NAME] [--out DIR]

``FOLDER`` holds ``flight_lines.parquet`` and ``airline_lines.parquet``, of which
``--flight-file`` picks one delivered file. With ``--csv`` it holds text files instead:
``airlines.csv`` and the flights file, ``flights.csv`` unless named. Mode 0
(default, and for any unknown text) prints ``(name,kpi)`` lines, mode 1 prints
``[name,kpi]`` lines, mode 2 publishes the three stage tables under ``--out`` (or the
shared work area) and prints the final ``name<TAB>kpi`` lines.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tarmac.plans.entry import FLIGHTS_CSV, rank_by_mode, rank_csv
from tarmac.sources import tables
from tarmac.sources.sinks import print_report

STYLE_BY_MODE = {"1": "bracket", "2": "tsv"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description="Print an airline delay ranking.")
    parser.add_argument("folder")
    parser.add_argument("--csv", action="store_true")
    parser.add_argument("--mode", default=None)
    parser.add_argument("--flight-file", default=None)
    parser.add_argument("--out", default=None)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tarmac-ranking").getOrCreate()
    if args.csv:
        ranking = rank_csv(spark, args.folder, args.mode, args.flight_file or FLIGHTS_CSV, args.out)
    else:
        ranking = rank_by_mode(
            spark,
            tables.flight_lines(spark, args.folder),
            tables.airline_lines(spark, args.folder),
            mode=args.mode,
            flight_file=args.flight_file,
            out_dir=args.out,
        )
    print_report(ranking, STYLE_BY_MODE.get(args.mode, "tuple"))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
