"""Command line: run a task, every task, the ingest job, or any single job.

    python -m visitflow run-task --data DIR --task 2 [--n 100 --k 10 --seed 0]
    python -m visitflow run-all --data DIR
    python -m visitflow ingest --data DIR --output DIR
    python -m visitflow show NAME --data DIR [--limit 20]

Result and intermediate tables go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from visitflow import jobs
from visitflow.session import build_session


def _job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="visitflow")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("run-task")
    p.add_argument("--data", required=True)
    p.add_argument("--task", type=int, required=True)
    p.add_argument("--n", type=int, default=100)
    p.add_argument("--k", type=int, default=10)
    p.add_argument("--seed", type=int, default=0)
    p = sub.add_parser("run-all")
    p.add_argument("--data", required=True)
    p.add_argument("--n", type=int, default=100)
    p.add_argument("--k", type=int, default=10)
    p.add_argument("--seed", type=int, default=0)
    p = sub.add_parser("ingest")
    p.add_argument("--data", required=True)
    p.add_argument("--output")
    p = sub.add_parser("show")
    p.add_argument("name", choices=_job_names())
    p.add_argument("--data", required=True)
    p.add_argument("--limit", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "run-task":
        jobs.run_session_task(spark, args.data, args.task, n=args.n, k=args.k, seed=args.seed).show(truncate=False)
    elif args.command == "run-all":
        jobs.run_all_session_tasks(spark, args.data, n=args.n, k=args.k, seed=args.seed).orderBy("task_id").show(100)
    elif args.command == "ingest":
        jobs.ingest_user_actions(spark, args.data, args.output).groupBy("date").count().orderBy("date").show(400)
    else:
        getattr(jobs, args.name)(spark, args.data).show(args.limit, truncate=False)


if __name__ == "__main__":
    main()
