"""Run a streaming job on incoming Parquet files. Restart it to resume from its checkpoint."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.cli.session import create_session
from starcast.features.matrix import FeatureTables
from starcast.models.model_store import load_model
from starcast.models.scoring import score_pairs
from starcast.sources import schemas
from starcast.sources.dataset import Dataset
from starcast.streaming import activity, ratings, scoring
from starcast.streaming.runtime import read_stream

_ARGUMENT_HELP = {
    "inbox": "the folder in which the rows arrive",
    "photo_inbox": "the folder in which the photos arrive",
    "data_dir": "the folder of Parquet tables",
    "model": "the folder of a saved model",
    "features": "the folder of that model's feature tables",
    "output": "the folder for the result and the job's checkpoint",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Start the selected streaming job and wait for it to terminate."""
    parser = ArgumentParser(prog="starcast-stream", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, start_fn, input_args in (
        ("posts", _start_posts_stream, ["inbox", "photo_inbox"]),
        ("monthly-tips", _start_monthly_tips_stream, ["inbox"]),
        ("checkins", _start_checkins_stream, ["inbox"]),
        ("user-stats", _start_user_stats_stream, ["inbox", "data_dir"]),
        ("errors", _start_errors_stream, ["inbox", "model", "features"]),
        ("score", _start_scoring_stream, ["inbox", "model", "features"]),
    ):
        subparser = subparsers.add_parser(
            name, help=start_fn.__doc__, description=start_fn.__doc__
        )
        subparser.set_defaults(start=start_fn)
        for arg_name in [*input_args, "output"]:
            subparser.add_argument(arg_name, help=_ARGUMENT_HELP[arg_name])
        subparser.add_argument(
            "--interval", help='keep running, with a batch every e.g. "1 minute"'
        )

    args = parser.parse_args(argv)
    args.start(create_session("starcast stream"), args).awaitTermination()


def _start_posts_stream(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Maintain tip and photo counts per business."""
    tips = read_stream(spark, given.inbox, schemas.TIPS)
    photos = read_stream(spark, given.photo_inbox, schemas.PHOTOS)
    return activity.start_post_counts_stream(tips, photos, given.output, given.interval)


def _start_monthly_tips_stream(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Maintain monthly tip counts per business, updating past months with late-arriving tips."""
    tips = read_stream(spark, given.inbox, schemas.TIPS)
    return activity.start_monthly_tips_stream(tips, given.output, given.interval)


def _start_checkins_stream(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Maintain the latest check-in record per business."""
    checkins = read_stream(spark, given.inbox, schemas.CHECKINS)
    return activity.start_checkins_stream(checkins, given.output, given.interval)


def _start_user_stats_stream(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Maintain rating statistics per user."""
    ratings_stream = read_stream(spark, given.inbox, schemas.RATINGS)
    dataset = Dataset(spark, given.data_dir)
    return ratings.start_user_stats_stream(
        ratings_stream, dataset.users, dataset.businesses, given.output, given.interval
    )


def _start_errors_stream(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Track a saved model's prediction errors per business as actual ratings arrive."""
    model = load_model(spark, given.model)
    features = FeatureTables.read(spark, given.features)
    ratings_stream = read_stream(spark, given.inbox, schemas.RATINGS)
    score_fn = partial(score_pairs, model, features)
    return ratings.start_prediction_errors_stream(
        ratings_stream, score_fn, given.output, given.interval
    )


def _start_scoring_stream(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Score each incoming user-business pair once with a saved model."""
    pairs = read_stream(spark, given.inbox, schemas.RATINGS)
    features = FeatureTables.read(spark, given.features)
    return scoring.follow_pairs(
        pairs, given.model, features, given.output, given.interval
    )
