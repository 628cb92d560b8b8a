"""Run one batch job over a data folder and write its result as Parquet.

    python -m burstscope <job> <data_dir> <out_dir> [--master local[8]] [--checkpoint DIR]
    python -m burstscope --list
"""

from __future__ import annotations

import argparse
import sys

from burstscope.plans import accounts, archive, bursts, entities, lists, posts, series, words

MODULES = (archive, posts, words, accounts, series, bursts, entities, lists)


def jobs() -> dict:
    """Every ``<name>_job(spark, base_dir)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="burstscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint", default=None, help="shared folder for checkpoints")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(table))
        return 0
    if args.job not in table or not (args.data_dir and args.out_dir):
        parser.error(f"unknown job {args.job!r} or missing folders; see --list")
    from burstscope.session import build_session
    conf = {"spark.checkpoint.dir": args.checkpoint} if args.checkpoint else {}
    spark = build_session(f"burstscope-{args.job}", master=args.master, conf=conf)
    table[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
