"""Run one job and write its result as Parquet.

    spark-submit --py-files listsync.zip listsync/__main__.py JOB DATA_DIR OUT [--group ID]
        [--subscribers-only] [--as-of SECONDS] [--zone ZONE] [--store NAME] [--senders N]
        [--relay-text TEXT] [--cancelled-status ID] [--filter-order-email]
        [--state-dir DIR] [--transport MODULE:FACTORY]

JOB is the name of a function in :mod:`listsync.jobs` (for example
``export_receivers`` or ``sync_diff_counts``); DATA_DIR holds the tables as
``{DATA_DIR}/{name}.parquet``. The result is written to OUT, which must not
exist yet. Jobs that keep state (snapshots, logs, stream progress) keep it
below the session's ``spark.checkpoint.dir``, or in --state-dir, from which the
next run resumes. Requests are only sent with --transport, which names a function
without arguments that returns a transport; it can read its token from the
environment. Without it, sending is a dry run.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
import time

from pyspark.sql import SparkSession

from listsync import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="listsync", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("out")
    parser.add_argument("--group", help="mailing-list group id")
    parser.add_argument("--subscribers-only", action="store_true",
                        help="leave the buyer feed out")
    parser.add_argument("--as-of", type=int, help="the run's clock, epoch seconds")
    parser.add_argument("--zone", help="time zone of the shop's local timestamps")
    parser.add_argument("--store", help="store name written into records")
    parser.add_argument("--senders", type=int, help="tasks sending requests at once")
    parser.add_argument("--relay-text", help="text in marketplace relay addresses, which aren't mailed")
    parser.add_argument("--cancelled-status", type=int, help="order status that means cancelled")
    parser.add_argument("--filter-order-email", action="store_true", default=None,
                        help="drop orders placed with a relay address")
    parser.add_argument("--state-dir", help="shared folder of a stream's progress")
    parser.add_argument("--transport", help="MODULE:FACTORY of the transport that sends requests")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    changes = {k: v for k, v in [("group_id", args.group), ("as_of", args.as_of),
                                 ("source_timezone", args.zone), ("store_name", args.store),
                                 ("senders", args.senders), ("relay_text", args.relay_text),
                                 ("cancelled_status_id", args.cancelled_status),
                                 ("filter_order_email", args.filter_order_email)]
               if v is not None}
    if args.subscribers_only:
        changes["include_buyers"] = False
    kwargs = {}
    accepted = inspect.signature(fn).parameters
    if "config" in accepted:
        kwargs["config"] = jobs.SHOP_SETTINGS.with_(**{"as_of": int(time.time())} | changes)
    elif changes:
        parser.error(f"{args.job} takes no export settings")
    if args.state_dir:
        name = next((n for n in ("state_dir", "out_dir") if n in accepted), None)
        if not name:
            parser.error(f"{args.job} keeps no state")
        kwargs[name] = args.state_dir
    if "transport_factory" in accepted:
        if args.transport:
            module, _, factory = args.transport.partition(":")
            kwargs["transport_factory"] = getattr(importlib.import_module(module), factory)
        else:
            print("dry run: no --transport given, nothing is sent", file=sys.stderr)
    elif args.transport:
        parser.error(f"{args.job} sends nothing")

    spark = SparkSession.builder.appName(f"listsync {args.job}").getOrCreate()
    fn(spark, args.data_dir, **kwargs).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
