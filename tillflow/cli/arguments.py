"""Helpers for registering subcommands and converting their arguments to library objects."""

import argparse
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.maintain import unread_messages
from tillflow.operators.decode import rename_to_table_columns
from tillflow.session import build_session
from tillflow.settings import Period, RatingRules
from tillflow.sources.folders import Folder
from tillflow.sources.tables import Table, VersionedTable, open_table
from tillflow.sources.topics import FolderTopic, Topic, open_topic
from tillflow.streaming.run import StreamRun

ArgumentSpecs = dict[str, dict]

# Arguments that specify data locations.
_TABLE_ARG_NAMES = {
    "source",
    "sales",
    "reviews",
    "joined",
    "output",
    "quarantine",
    "links",
    "model",
}
_FOLDER_ARG_NAMES = {
    "csv",
    "jsonl",
    "topic",
    "sales_topic",
    "review_topic",
    "dataset",
    "checkpoint",
    "log",
}
_HISTORY_ARG_NAMES = {"recent", "totals", "late"}


def argument(name: str, help_text: str, **kwargs: object) -> ArgumentSpecs:
    """Build an argument spec from `argparse` keyword arguments. Combine specs with `|`."""
    return {name: {"help": help_text, **kwargs}}


def key_value_option(name: str, help_text: str) -> ArgumentSpecs:
    """Build the spec for a repeatable KEY=VALUE option."""

    def key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    return argument(
        name,
        help_text,
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


def topic(name: str = "topic") -> ArgumentSpecs:
    """Build the specs for a topic address and its Kafka connector options."""
    options = key_value_option("--kafka-option", "an option of Spark's Kafka connector")
    return argument(name, "kafka://host:port/name, or a folder of messages") | options


COMMON_ARGS = {
    **argument("--format", "the format of lake tables", default="parquet"),
    **key_value_option("--conf", "a Spark setting"),
}
PERIOD_ARGS = {
    **argument(
        "--start", "the first day", type=date.fromisoformat, default=Period.start
    ),
    **argument("--end", "the last day", type=date.fromisoformat, default=Period.end),
}
RATING_RULE_ARGS = {
    **argument(
        "--min-reviews",
        "needed for a rating",
        type=int,
        default=RatingRules.min_reviews,
    ),
    **argument(
        "--good-from",
        "the lowest Good rating",
        type=float,
        default=RatingRules.good_from,
    ),
    **argument(
        "--alert-below",
        "the alert threshold",
        type=float,
        default=RatingRules.alert_below,
    ),
}
STREAM_ARGS = {
    **argument(
        "--checkpoint", "the folder that keeps this stream's progress", required=True
    ),
    **argument("--follow", "wait for more messages until stopped", action="store_true"),
    **argument(
        "--interval", "the least time between micro-batches", default=StreamRun.interval
    ),
    **argument(
        "--batch-size",
        "the most messages (of a folder: files) per micro-batch",
        type=int,
    ),
}
CHECKPOINT_ARG = argument(
    "--checkpoint", "a folder that keeps offsets, so that only new messages are read"
)
BY_MONTH_ARG = argument(
    "--by-month", "file a new table by month of invoice", action="store_true"
)
JOIN_TYPE_ARG = argument(
    "--how", "left keeps unreviewed sales", choices=["inner", "left"], default="inner"
)


@dataclass(frozen=True)
class Call:
    """Context for one subcommand invocation. Methods take the name of a location argument."""

    args: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, created lazily on first access."""
        app_name = f"tillflow {self.args.command}"
        return build_session(app_name, self.args.format, dict(self.args.conf))

    def table(self, arg_name: str) -> Table:
        """Return an output table. Overwrites clear its path, so no other path may overlap it."""
        path = getattr(self.args, arg_name)
        for other_arg in (_TABLE_ARG_NAMES | _FOLDER_ARG_NAMES | _HISTORY_ARG_NAMES) - {
            arg_name
        }:
            location = getattr(self.args, other_arg, None)
            if location and isinstance(open_topic(location), FolderTopic):
                if Folder(self.spark, path).overlaps(Folder(self.spark, location)):
                    raise ValueError(
                        f"{arg_name} and {other_arg} must be separate folders"
                    )
        return Table(path, self.args.format, getattr(self.args, "by_month", False))

    def versioned_table(self, arg_name: str) -> VersionedTable:
        """Return a versioned output table."""
        return VersionedTable(getattr(self.args, arg_name), self.args.format)

    def stored_table(self, arg_name: str) -> Table | VersionedTable:
        """Open a plain or versioned table for reading."""
        return open_table(self.spark, getattr(self.args, arg_name), self.args.format)

    def rows(self, arg_name: str) -> DataFrame:
        """Read a table, normalizing any message-style column names such as InvoiceNo."""
        return rename_to_table_columns(self.stored_table(arg_name).read(self.spark))

    def rows_of_period(self, arg_name: str) -> DataFrame:
        """Read the sales in the reporting period, pruning month partitions if the table has any."""
        table = self.stored_table(arg_name)
        if isinstance(table, VersionedTable):
            return self.rows(arg_name).filter(self.period.contains())
        df = rename_to_table_columns(table.read_period(self.spark, self.period))
        return df.filter(self.period.contains())

    def topic(self, arg_name: str = "topic") -> Topic:
        """Open a Kafka or file-based topic."""
        return open_topic(getattr(self.args, arg_name), dict(self.args.kafka_option))

    def messages(self, arg_name: str = "topic") -> DataFrame:
        """Read all messages from a topic as a batch DataFrame."""
        return self.topic(arg_name).read(self.spark)

    def new_messages(self) -> AbstractContextManager[DataFrame]:
        """Return a context manager yielding unprocessed messages (all, without a checkpoint)."""
        if self.args.checkpoint:
            return unread_messages(self.spark, self.topic(), self.args.checkpoint)
        return nullcontext(self.messages())

    def stream(self, arg_name: str = "topic") -> DataFrame:
        """Read a topic as a streaming DataFrame."""
        return self.topic(arg_name).stream(self.spark, self.args.batch_size)

    @property
    def period(self) -> Period:
        """The reporting period."""
        return Period(self.args.start, self.args.end)

    @property
    def rules(self) -> RatingRules:
        """The rating thresholds."""
        return RatingRules(
            self.args.min_reviews, self.args.good_from, self.args.alert_below
        )

    @property
    def run(self) -> StreamRun:
        """The checkpoint and trigger settings for the streaming query."""
        return StreamRun(self.args.checkpoint, self.args.follow, self.args.interval)


CommandHandler = Callable[[Call], None]


@dataclass
class CommandRegistry:
    """Decorator that registers functions as subcommands by name, with docstrings as help text."""

    declared: list[tuple[CommandHandler, tuple[ArgumentSpecs, ...]]] = field(
        default_factory=list
    )

    def __call__(
        self, *arg_groups: ArgumentSpecs
    ) -> Callable[[CommandHandler], CommandHandler]:
        def register(handler: CommandHandler) -> CommandHandler:
            self.declared.append((handler, arg_groups))
            return handler

        return register

    def add_to(self, subparsers: argparse.Action) -> None:
        """Add a subparser for each registered handler."""
        for handler, arg_groups in self.declared:
            parser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=handler.__doc__,
                description=handler.__doc__,
                formatter_class=argparse.ArgumentDefaultsHelpFormatter,
            )
            parser.set_defaults(action=handler)
            for group in (*arg_groups, COMMON_ARGS):
                for name, kwargs in group.items():
                    parser.add_argument(name, **kwargs)
