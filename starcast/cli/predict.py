"""Train a rating model on an export directory and predict ratings for user-business pairs."""

from __future__ import annotations

import logging
import math
from argparse import ArgumentParser
from collections.abc import Sequence
from typing import Any

from starcast.cli.options import add_options, read_options
from starcast.cli.session import create_session
from starcast.features.encoding import DEFAULT_ENCODING
from starcast.functions.ratings import ERROR_BANDS
from starcast.models.settings import PRODUCTION_SETTINGS
from starcast.plans.prediction_job import PredictionJob
from starcast.sources.csv_lines import TRAINING_FILE
from starcast.sources.export import BadExportError


def main(argv: Sequence[str] | None = None) -> None:
    """Run the prediction job and print its accuracy report."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    settings = read_options(parser, args, PRODUCTION_SETTINGS)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)

    artifacts_dir = args.artifacts or f"{args.output.rstrip('/')}.artifacts"
    job = PredictionJob(
        create_session("starcast"),
        artifacts=args.input_folder if args.score_only else artifacts_dir,
        settings=settings,
        encoding=read_options(parser, args, DEFAULT_ENCODING),
        training_file=args.training_file,
        nudge_step=args.nudge,
        single_file=args.single_file,
    )
    try:
        if args.score_only:
            report = job.score(args.pairs_file, args.output)
        else:
            report = job.run(args.input_folder, args.pairs_file, args.output)
    except (BadExportError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"starcast: {error}") from error
    print(_format_accuracy_report(report["accuracy"]))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starcast", description=__doc__)
    add = parser.add_argument
    add(
        "input_folder",
        help="holds user, business, checkin, tip and photo.json, and the ratings",
    )
    add(
        "pairs_file",
        help="CSV with user_id, business_id and, for an accuracy report, stars",
    )
    add(
        "output",
        help="folder for the predictions, or their file; an earlier output is replaced",
    )
    add(
        "--artifacts",
        help="folder for the model, features and report; default OUTPUT.artifacts",
    )
    add(
        "--training-file",
        default=TRAINING_FILE,
        help="the ratings CSV; default %(default)s",
    )
    add(
        "--score-only",
        action="store_true",
        help="input_folder is an earlier run's artifacts",
    )
    add("--single-file", action="store_true", help="make output one plain CSV file")
    add(
        "--nudge",
        type=float,
        default=0.0,
        help="move predictions this far towards whole stars",
    )
    add_options(parser, "model settings", PRODUCTION_SETTINGS)
    add_options(parser, "feature encoding", DEFAULT_ENCODING)
    return parser


def _format_accuracy_report(accuracy: dict[str, Any] | None) -> str:
    if accuracy is None:
        return "The pairs have no stars, so accuracy was not measured."
    lines = [f"RMSE {accuracy['rmse']:.6f} over {accuracy['labelled_pairs']} pairs"]
    for (lower, upper), bucket in zip(
        ERROR_BANDS, accuracy["error_buckets"], strict=True
    ):
        label = f"{lower} or more" if math.isinf(upper) else f"{lower} to {upper}"
        lines.append(
            f"  off by {label:<9} {bucket['pairs']:>12} {bucket['share']:8.2%}"
        )
    return "\n".join(lines)
