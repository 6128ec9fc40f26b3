"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files ledgerline.zip -m ledgerline enrich_left /data/chain /data/out/enrich_left

The job names are the functions of :mod:`ledgerline.entrypoints`; each runs
with its example parameters over the tables in ``root``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerline import entrypoints


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(entrypoints.__all__))
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = getattr(entrypoints, args.job)(spark, args.root)
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
