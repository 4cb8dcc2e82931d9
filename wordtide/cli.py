"""The command line: ``wordtide <command> [options]``."""

from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wordtide import commands
from wordtide.jobs.delivery import RETRY_SECONDS
from wordtide.jobs.topic_names import LINE_TOPIC, SINK_TOPIC, SOURCE_TOPIC
from wordtide.jobs.window_counts import PRINTED_WINDOW_SECONDS, PUBLISHED_WINDOW_SECONDS
from wordtide.plans.catalog import get_all_plans
from wordtide.session import build_session
from wordtide.sources.generator import StringGenerator

# Default addresses, and the generator's default rates in rows per second.
DEFAULT_BROKERS = "localhost:9092"
DEFAULT_HOST = "localhost"
DEFAULT_PORT = 12345
DEFAULT_COUNT_FEED_RATE = 10_000
DEFAULT_PUBLISH_FEED_RATE = 100

# An idle job would otherwise ask its source for news a hundred times a second.
STREAMING_OPTIONS = {"spark.sql.streaming.pollingDelay": "200ms"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = build_parser().parse_args(argv)
    run(build_session(f"wordtide {args.command}", STREAMING_OPTIONS), args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command. A streaming one goes on until it is interrupted or its time is up."""
    query = args.handler(spark, args)
    if query is not None:
        try:
            query.awaitTermination(args.run_seconds)
        finally:
            query.stop()


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    parser = ArgumentParser(
        prog="wordtide", description="Word counts over text files and streams."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(
        handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> None:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(handler=handler, output=None)
        for add_options in option_groups:
            add_options(subparser)

    printed = _make_window_args(PRINTED_WINDOW_SECONDS)
    published = _make_window_args(PUBLISHED_WINDOW_SECONDS)
    command(commands.count_files, _input_files, _text_output)
    command(
        commands.count_feed,
        _make_feed_args(DEFAULT_COUNT_FEED_RATE),
        _text_output,
        _stream,
    )
    command(
        commands.count_socket,
        _make_socket_args(port=None),
        printed,
        _text_output,
        _stream,
    )
    command(
        commands.route_socket, _make_socket_args(DEFAULT_PORT), _text_output, _stream
    )
    command(
        commands.count_topic,
        _make_topic_args(LINE_TOPIC),
        _make_consumer_args("count-group"),
        printed,
        _text_output,
        _stream,
    )
    command(
        commands.count_topic_to_topic,
        _two_topics,
        _make_consumer_args("relay-group"),
        published,
        _stream,
    )
    command(commands.relay, _two_topics, _make_consumer_args("relay-group"), _stream)
    command(
        commands.publish_feed,
        _make_feed_args(DEFAULT_PUBLISH_FEED_RATE),
        _make_topic_args(SOURCE_TOPIC),
        _stream,
    )
    command(
        commands.publish_socket,
        _make_socket_args(DEFAULT_PORT),
        _make_topic_args(LINE_TOPIC),
        _stream,
    )
    command(commands.watch_folder, _watched_folder, _stream)
    command(commands.plan, _plan)
    return parser


def _input_files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        action="append",
        default=[],
        help="a file or folder; repeatable; else a sample",
    )


def _text_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a folder for the result lines; else they are printed"
    )


def _stream(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", help="where progress is kept; give it again to resume"
    )
    parser.add_argument("--run-seconds", type=int, help="stop after this long")


def _make_window_args(seconds: int) -> Callable[[ArgumentParser], None]:
    def add_options(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--window", type=int, default=seconds, help="window length in seconds"
        )

    return add_options


def _make_feed_args(rate: int) -> Callable[[ArgumentParser], None]:
    def add_options(parser: ArgumentParser) -> None:
        parser.add_argument("--rate", type=int, default=rate, help="strings per second")
        parser.add_argument(
            "--seed", type=int, default=StringGenerator.seed, help="fixes the strings"
        )

    return add_options


def _make_socket_args(port: int | None) -> Callable[[ArgumentParser], None]:
    def add_options(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--host", "--hostname", default=DEFAULT_HOST, help="the text server"
        )
        source = parser.add_mutually_exclusive_group(required=port is None)
        source.add_argument(
            "--port", type=int, default=port, help="the text server's port"
        )
        source.add_argument(
            "--lines-from", help="watch this folder of text files instead"
        )

    return add_options


def _add_broker_args(parser: ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group()
    place.add_argument(
        "--brokers", "--broker-list", default=DEFAULT_BROKERS, help="the Kafka brokers"
    )
    place.add_argument(
        "--topic-root", help="keep topics as folders under this one instead"
    )
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="any other option of Spark's Kafka connector; repeatable",
    )


def _make_topic_args(name: str) -> Callable[[ArgumentParser], None]:
    def add_options(parser: ArgumentParser) -> None:
        _add_broker_args(parser)
        parser.add_argument("--topic", default=name, help="the topic")

    return add_options


def _two_topics(parser: ArgumentParser) -> None:
    _add_broker_args(parser)
    parser.add_argument(
        "--source-topic", default=SOURCE_TOPIC, help="the topic to read"
    )
    parser.add_argument(
        "--sink-topic", default=SINK_TOPIC, help="the topic to publish to"
    )


def _make_consumer_args(group: str) -> Callable[[ArgumentParser], None]:
    def add_options(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--group", "--groupId", default=group, help="its runs continue each other"
        )
        parser.add_argument(
            "--starting-offsets", default="latest", help="where a new group begins"
        )
        parser.add_argument(
            "--commits", help="a Parquet table of commits to take the group over from"
        )
        parser.add_argument(
            "--partitions",
            type=int,
            help="how many the topic has; for --commits on Kafka",
        )
        parser.add_argument(
            "--drop-retries", action="store_true", help="take each record id once"
        )
        parser.add_argument(
            "--retry-seconds",
            type=int,
            default=RETRY_SECONDS,
            help="how long ids are kept",
        )

    return add_options


def _watched_folder(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="the folder to watch")
    parser.add_argument(
        "--output", required=True, help="a Parquet folder for the updates"
    )
    parser.add_argument(
        "--whole-files", action="store_true", help="quicker for many small files"
    )
    parser.add_argument(
        "--batch-mb",
        type=int,
        default=1024,
        help="how much of a backlog to take at once",
    )


def _plan(parser: ArgumentParser) -> None:
    plans = get_all_plans()
    summaries = (
        f"  {name}\n      {plan.__doc__.splitlines()[0]}"
        for name, plan in plans.items()
    )
    parser.epilog = "\n".join(["plans:", *summaries])
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.add_argument(
        "name", choices=plans, metavar="name", help="one of the plans below"
    )
    parser.add_argument("--data", required=True, help="the folder of the capture")
    parser.add_argument("--output", help="a new Parquet folder for the whole result")
