"""Run one job from the command line.

    python -m tidemark JOB DATA_DIR [--out PATH]

DATA_DIR holds the raw tables as ``<name>.parquet``. The result is written as
Parquet to ``--out`` when given, else its row count is printed. Stored
layers go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from tidemark.plans import audit, jobs, landing, maintenance, pipeline, reports
from tidemark.session import build_session

MODULES = (pipeline, reports, audit, landing, maintenance, jobs)


def available() -> dict:
    """Public job functions of the plan modules, by name."""
    out = {}
    for m in MODULES:
        for name in getattr(m, "__all__", None) or dir(m):
            f = getattr(m, name)
            if not (inspect.isfunction(f) and not name.startswith("_") and f.__module__ == m.__name__):
                continue
            params = list(inspect.signature(f).parameters.values())
            if [q.name for q in params[:2]] == ["spark", "data_dir"] and all(
                    q.default is not inspect.Parameter.empty for q in params[2:]):
                out[name] = f
    return out


def main(argv: list[str] | None = None) -> None:
    jobs_by_name = available()
    p = argparse.ArgumentParser(prog="tidemark", description="Run one tidemark job.")
    p.add_argument("job", choices=sorted(jobs_by_name))
    p.add_argument("data_dir")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--master", help="Spark master, when not set by spark-submit")
    a = p.parse_args(argv)
    spark = build_session(master=a.master, app_name=f"tidemark-{a.job}")
    df = jobs_by_name[a.job](spark, a.data_dir)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        print(df.count())


if __name__ == "__main__":
    main()
