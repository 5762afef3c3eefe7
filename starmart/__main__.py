"""Command line: ``python -m starmart JOB SOURCE_DIR [--warehouse DIR] [--out PATH] ...``.

Runs one job from :mod:`starmart.jobs` over the source tables in SOURCE_DIR
and either writes the result as Parquet to PATH or prints its first rows.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from starmart import jobs
from starmart.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart", description="Run a courier-warehouse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder of the source tables, or catalog:DATABASE")
    parser.add_argument("--warehouse", dest="warehouse_dir", help="folder of a lasting warehouse that the job refreshes or reads")
    parser.add_argument("--load-date", type=dt.date.fromisoformat, help="date stamped on loaded rows (YYYY-MM-DD)")
    parser.add_argument("--force", action="store_true", default=None, help="reload even if nothing is newer")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's own)")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    options = {k: v for k in ("warehouse_dir", "load_date", "force") if (v := getattr(args, k)) is not None}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    result = job(build_session(args.master), args.source_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
