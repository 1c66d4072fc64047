"""The commands' arguments."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date, datetime

from linkgauge.catalog import discover_queries, get_query_description
from linkgauge.cli import commands
from linkgauge.functions.limits import Limit
from linkgauge.outliers.detection import CONTAMINATION
from linkgauge.plans.retention import DAYS_TO_KEEP
from linkgauge.reports.dashboard import PAGES
from linkgauge.schema import METRICS
from linkgauge.streaming.ingest import WATERMARK_DELAY
from linkgauge.streaming.monitors import SCORE_CUTOFF
from linkgauge.streaming.runner import DEFAULT_TRIGGER


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="linkgauge", description="Network telemetry jobs on Spark."
    )
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *add_arguments: Callable, tables: str = ""
    ) -> ArgumentParser:
        """Add the command that ``run`` carries out; ``tables`` names the lake's parts it uses."""
        name = run.__name__.replace("_", "-")
        sub = choices.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run, since=None)
        sub.add_argument(
            "--format", default="parquet", help="table format (default: %(default)s)"
        )
        sub.add_argument(
            "--s3-endpoint", metavar="URL", help="S3-compatible store behind s3a://"
        )
        if tables:
            _add_path_args(sub, tables.split())
        for add in add_arguments:
            add(sub)
        return sub

    streamed = "bronze silver checkpoints"
    served = "silver gold outliers forecasts"
    command(commands.ingest, _source, _trigger, _once, _watermark, tables=streamed)
    command(commands.live, _source, _trigger, _watermark, tables=streamed).set_defaults(
        format="delta"
    )
    command(
        commands.quarantine,
        _source,
        _trigger,
        _once,
        tables="accepted quarantine checkpoints",
    )
    command(commands.catch_up, _source, _run_time, tables=f"{streamed} gold")
    command(commands.monitor, _monitor, _trigger, _once, tables=f"{streamed} forest")
    command(commands.gold, _run_time, tables="silver gold")
    command(commands.outliers, _contamination, tables="silver outliers")
    command(commands.forecast, _limits, tables="silver forecasts")
    command(commands.save_models, tables="silver forest forecast_models")
    command(commands.publish, _database, tables=served)
    command(
        commands.refresh, _database, _run_time, _limits, _contamination, tables=served
    )
    command(commands.report, _page, _database, _save)
    command(commands.describe, _save, tables="silver")
    command(commands.check_freshness, _freshness)
    command(commands.backfill, tables="bronze backfilled")
    command(commands.repair, _since, tables="bronze silver repaired")
    command(commands.compact, _since, tables="silver compacted")
    command(commands.retire, _retention, tables="silver recent archive totals gold")
    command(commands.rollups, tables="silver rollups")
    command(commands.replay, _channel, tables="bronze")
    command(commands.query, _query, _save)
    return parser


def _add_path_args(sub: ArgumentParser, names: list[str]) -> None:
    sub.add_argument(
        "--lake", required=True, metavar="ROOT", help="root of the standard layout"
    )
    for name in names:
        flag = f"--{name.replace('_', '-')}"
        sub.add_argument(
            flag, metavar="PATH", help="use this path, not the one under the root"
        )


def _channel(sub: ArgumentParser):
    channel = sub.add_mutually_exclusive_group(required=True)
    channel.add_argument(
        "--topic", nargs=2, metavar=("SERVERS", "NAME"), help="a Kafka topic"
    )
    channel.add_argument(
        "--message-folder", metavar="PATH", help="text files, one message a line"
    )
    _add_key_value_arg(sub, "--topic-option", "option of the Kafka connector")
    return channel


def _source(sub: ArgumentParser) -> None:
    about = "a Parquet table with the columns arrived_at and payload"
    _channel(sub).add_argument("--message-table", metavar="PATH", help=about)


def _trigger(sub: ArgumentParser) -> None:
    about = "time between batches (default: %(default)s)"
    sub.add_argument("--trigger", default=DEFAULT_TRIGGER, help=about)


def _once(sub: ArgumentParser) -> None:
    about = "work off the backlog and end"
    sub.add_argument(
        "--once", dest="trigger", action="store_const", const=None, help=about
    )


def _watermark(sub: ArgumentParser) -> None:
    about = "how long a window waits for late readings (default: %(default)s)"
    sub.add_argument("--watermark", default=WATERMARK_DELAY, help=about)


def _monitor(sub: ArgumentParser) -> None:
    sub.add_argument("name", choices=commands.MONITORS)
    sub.add_argument(
        "--rules", metavar="PATH", help="alert rules (default: the service limits)"
    )
    sub.add_argument(
        "--cutoff", type=float, default=SCORE_CUTOFF, help="least outlier score"
    )


def _run_time(sub: ArgumentParser) -> None:
    about = "ISO-8601 time, UTC if without offset (default: now)"
    sub.add_argument("--run-time", type=datetime.fromisoformat, help=about)


def _since(sub: ArgumentParser) -> None:
    about = (
        "renew only the dates from this UTC date on and keep the others (default: all)"
    )
    sub.add_argument("--since", type=date.fromisoformat, metavar="DATE", help=about)


def _retention(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--days", type=int, default=DAYS_TO_KEEP, help="days to keep (%(default)s)"
    )
    about = "the UTC date from which they are counted back (default: today)"
    sub.add_argument("--run-date", type=date.fromisoformat, metavar="DATE", help=about)


def _contamination(sub: ArgumentParser) -> None:
    about = "share of the windows to flag (default: %(default)s)"
    sub.add_argument("--contamination", type=float, default=CONTAMINATION, help=about)


def _limits(sub: ArgumentParser) -> None:
    about = (
        "replaces the metric's service limit, as in latency:above:80; may be repeated"
    )
    sub.add_argument("--limit", type=_limit, action="append", default=[], help=about)


def _database(sub: ArgumentParser) -> None:
    target = sub.add_mutually_exclusive_group(required=True)
    about = f"a JDBC database; its password is read from {commands.PASSWORD_ENV_VAR}"
    target.add_argument("--jdbc-url", metavar="URL", help=about)
    target.add_argument(
        "--database", metavar="NAME", help="a database of Spark's catalog"
    )
    target.add_argument(
        "--serving-folder", metavar="PATH", help="a folder of tables in a lake"
    )
    _add_key_value_arg(
        sub, "--jdbc-option", "option of the JDBC source, such as user=NAME"
    )


def _freshness(sub: ArgumentParser) -> None:
    sub.add_argument("layer", choices=commands.FRESHNESS_CHECKS)
    store = sub.add_mutually_exclusive_group(required=True)
    store.add_argument(
        "--listing", metavar="PATH", help="a table that lists the store's objects"
    )
    store.add_argument(
        "--folder", metavar="PATH", help="the layer's folder, to be listed now"
    )
    _run_time(sub)


def _query(sub: ArgumentParser) -> None:
    queries = discover_queries()
    purposes = (
        f"  {name}\n      {get_query_description(query)}"
        for name, query in queries.items()
    )
    sub.epilog = "\n".join(["queries:", *purposes])
    sub.formatter_class = RawDescriptionHelpFormatter
    sub.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    sub.add_argument("data_dir", help="folder that holds each table as <name>.parquet")


def _page(sub: ArgumentParser) -> None:
    sub.add_argument("page", choices=PAGES)
    sub.add_argument("--client", metavar="ID", help="one client (default: all)")
    sub.add_argument(
        "--metric", choices=[metric.name for metric in METRICS], default="latency"
    )


def _save(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--save", metavar="PATH", help="store the result in this new folder"
    )


def _add_key_value_arg(sub: ArgumentParser, flag: str, about: str) -> None:
    sub.add_argument(
        flag, type=_pair, action="append", default=[], metavar="KEY=VALUE", help=about
    )


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _limit(text: str) -> Limit:
    try:
        name, direction, threshold = text.split(":")
        return Limit(
            {metric.name: metric for metric in METRICS}[name],
            direction,
            float(threshold),
        )
    except (KeyError, ValueError) as error:
        raise ArgumentTypeError(
            f"{text!r} is not a limit like latency:above:80"
        ) from error
