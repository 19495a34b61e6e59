"""Command line: run the sales batch job or any single job.

    python -m tillroll run --tables DIR [--landing DIR] [--dimensions database]
                           [--warehouse DIR] [--run-time ISO]
    python -m tillroll job NAME --tables DIR --out DIR

``run`` executes (or resumes, with the same run time) the whole batch job over
the input tables and prints the number of incentive rows published, unless another
run is at work. ``--landing`` reads the exported files from a real folder, and
``--dimensions database`` the customer, store and sales team tables from the database,
in place of the tables in DIR. ``job``
runs one function of ``tillroll.jobs`` and writes its result as Parquet.
Database settings come from ``tillroll.jdbc.*`` (pass them with --conf).
"""

from __future__ import annotations

import argparse

from tillroll import jobs
from tillroll.plans import batch as batch_plan
from tillroll.session import build_session, checkpoint_root, run_time, warehouse_root
from tillroll.sinks import jdbc
from tillroll.sources.database import dimensions_from_database
from tillroll.sources.folder import landing_from_folder
from tillroll.sources.tables import Dimensions, LandingZone, read_ledger


def _parse(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tillroll")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run or resume the batch job")
    run.add_argument("--tables", required=True)
    run.add_argument("--landing", default=None)
    run.add_argument("--dimensions", choices=["tables", "database"], default="tables")
    run.add_argument("--warehouse", default=None)
    run.add_argument("--run-time", default=None)
    one = sub.add_parser("job", help="run one job and write its result")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = _parse(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    if getattr(args, "warehouse", None):
        conf["tillroll.warehouse.dir"] = args.warehouse
    if getattr(args, "run_time", None):
        conf["tillroll.run.time"] = args.run_time
    spark = build_session(args.master, **conf)
    if args.command == "run":
        checkpoint_root(spark)
        root = warehouse_root(spark)
        db = jdbc.Database.from_session(spark)
        zone = landing_from_folder(spark, args.landing) if args.landing else LandingZone.from_tables(spark, args.tables)
        from_database = args.dimensions == "database"
        dims = dimensions_from_database(spark, db) if from_database else Dimensions.from_tables(spark, args.tables)
        rows = batch_plan.run_claimed_batch(
            spark, zone, dims, read_ledger(spark, args.tables), batch_plan.Deployment(root, db), run_time(spark)
        )
        if rows is None:
            print("another run is at work; nothing was done")
        else:
            print(f"published {rows.count()} incentive rows under {root}")
    else:
        getattr(jobs, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.name} to {args.out}")


if __name__ == "__main__":
    main()
