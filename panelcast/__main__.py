"""Run one job from the command line.

    python -m panelcast JOB DATA_DIR [--out PATH] [--format parquet|csv] [--master URL]
                        [--checkpoint-dir SHARED_DIR]
    python -m panelcast --list

``DATA_DIR`` holds restaurant_sales.parquet, sales_revisions.parquet and
cuisine_trend.parquet. Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from panelcast import jobs
from panelcast.session import build_session
from panelcast.sources.sinks import write_table


def job_names() -> list[str]:
    """Names of the jobs that take (spark, data_dir)."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters) == ["spark", "data_dir"])


def main(argv=None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="python -m panelcast")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and tables")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        write_table(result, args.out, args.format)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
