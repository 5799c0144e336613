"""Command-line runner: ``python -m oddsflow QUERY TABLES_DIR [--out PATH] [--show N]``.

Runs one named query over the tables in ``TABLES_DIR`` and either shows its
first rows or writes the whole result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from oddsflow.plans import analysis, crawl, queries
from oddsflow.session import build_session

MODULES = (queries, crawl, analysis)


def available() -> dict:
    """Every function of the plans taking ``(spark, tables_dir)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and returns in (
                    "DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available()
    parser = argparse.ArgumentParser(prog="oddsflow", description=__doc__)
    parser.add_argument("query", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default from the environment")
    args = parser.parse_args(argv)
    spark = build_session(f"oddsflow-{args.query}", master=args.master)
    result = registry[args.query](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
