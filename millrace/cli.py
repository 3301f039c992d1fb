"""Run one job by name over a folder of tables.

    python -m millrace.cli JOB DATA_DIR [--show N] [--out PATH] [--master URL]

Prints the first rows, or writes the whole result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse

from millrace.plans.catalog import QUERIES
from millrace.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="millrace", description="Run a millrace job over a folder of tables.")
    parser.add_argument("job", choices=sorted(QUERIES))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the whole result as Parquet here")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = QUERIES[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
