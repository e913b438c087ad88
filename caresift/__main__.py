"""Run a caresift job from the command line and write its result.

    spark-submit --py-files caresift.zip caresift/__main__.py screen_all_clinics \
        --tables /data/screening --out /out/ready
    python -m caresift rejection_counts_by_clinic --tables /data/screening --show

The session comes from the environment (spark-submit, or a local session when
run with plain python). Results are written as Parquet unless --format csv is
given; CSV output keeps NULL and empty text distinct.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from caresift.plans import (
    approx, clusters, enrollments, handoff, header_mapping, history, incoming, ingest, jobs, operator_jobs, reports,
    rescreening, suggestions,
)
from caresift.sources.sinks import write_csv_by

MODULES = (jobs, operator_jobs, reports, rescreening, suggestions, header_mapping, history, approx, clusters, enrollments, incoming, ingest, handoff)


def available_jobs() -> dict:
    """Every public job function of the form f(spark, folder, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="caresift", description="Run a roster screening job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    result_to = parser.add_mutually_exclusive_group(required=True)
    result_to.add_argument("--out", help="where to write the result")
    result_to.add_argument("--show", action="store_true", help="print the first rows instead of writing")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--as-of", help="enrollment date, yyyy-mm-dd")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"caresift-{args.job}").getOrCreate()
    fn = registry[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables, **kwargs)
    if args.show:
        result.show(20, truncate=False)
    elif args.format == "csv":
        if "clinic_id" in result.columns:
            write_csv_by(result, args.out)
        else:
            write_csv_by(result.withColumn("_file_set", F.lit("all")), args.out, "_file_set", "part")
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
