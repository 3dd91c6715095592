"""Command line: list the jobs, or run one and write its result as Parquet.

    python -m sitemigrate list
    python -m sitemigrate run migrate_posts --source DIR --out DIR [--master local[8]]
"""

from __future__ import annotations

import argparse

from .catalog import JOBS


def describe() -> list[tuple[str, str]]:
    return [(name, (job.__doc__ or "").strip().splitlines()[0]) for name, job in JOBS.items()]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sitemigrate")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--source", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--master")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name, doc in describe():
            print(f"{name:30s} {doc}")
        return
    from .session import build_session
    spark = build_session(master=args.master)
    JOBS[args.job](spark, args.source).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
