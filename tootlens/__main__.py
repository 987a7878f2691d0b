"""Command line: run one named query over a data folder.

    python -m tootlens topic.top_hashtags /data/landed [--out /data/out/top] [--param k=20]

Queries are named ``<module>.<function>`` after ``tootlens.plans``
(``feed``, ``topic``, ``posts``, ``sentiment``, ``streams``).  Without ``--out`` the
result is printed; with it, the result is written as Parquet.
"""

import argparse
import importlib
import inspect

from tootlens.session import build_session

MODULES = ("feed", "topic", "posts", "sentiment", "streams")


def resolve(name: str):
    """The query function named ``<module>.<function>``."""
    module, _, func = name.partition(".")
    if module not in MODULES or not func:
        raise SystemExit(f"query must be one of {MODULES} followed by '.<name>', got {name!r}")
    fn = getattr(importlib.import_module(f"tootlens.plans.{module}"), func, None)
    if fn is None or func.startswith("_") or not callable(fn):
        raise SystemExit(f"no query {name!r}")
    return fn


def parse_params(fn, pairs):
    """Parameters given as name=value, converted to the types of the defaults."""
    sig = inspect.signature(fn)
    params = {}
    for pair in pairs:
        key, _, raw = pair.partition("=")
        if key not in sig.parameters:
            raise SystemExit(f"unknown parameter {key!r}")
        default = sig.parameters[key].default
        params[key] = type(default)(raw) if default is not inspect.Parameter.empty and default is not None else raw
    return params


def main(argv=None):
    """Run one query and print or write its result."""
    ap = argparse.ArgumentParser(prog="python -m tootlens", description="Run a tootlens query.")
    ap.add_argument("query", help="e.g. topic.top_hashtags")
    ap.add_argument("data_dir", help="folder holding the landed Parquet tables")
    ap.add_argument("--out", help="write the result as Parquet to this new path instead of printing it")
    ap.add_argument("--param", action="append", default=[], help="query parameter as name=value")
    ap.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = ap.parse_args(argv)
    fn = resolve(args.query)
    spark = build_session(f"tootlens {args.query}")
    df = fn(spark, args.data_dir, **parse_params(fn, args.param))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
