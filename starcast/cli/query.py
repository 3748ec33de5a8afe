"""Run a built-in query on a directory of Parquet tables."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence

from starcast.catalog import all_queries
from starcast.cli.options import add_options, read_options
from starcast.cli.session import create_session
from starcast.models.settings import PRODUCTION_SETTINGS
from starcast.storage.workspace import overwrite_table

# Options forwarded to the query as keyword arguments of the same name.
_QUERY_OPTIONS = ("output", "artifacts", "model_path", "parallelism")


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] | None = None
) -> None:
    """Run one of ``queries`` (default: the rating queries) and print or save its result."""
    queries = queries or all_queries()
    parser = _build_parser(queries)
    args = parser.parse_args(argv)
    query = queries[args.name]
    query_kwargs = {
        name: value for name in _QUERY_OPTIONS if (value := getattr(args, name))
    }
    accepted_params = inspect.signature(query).parameters
    for name in query_kwargs.keys() - accepted_params.keys():
        parser.error(f"{args.name} does not take --{name.replace('_', '-')}")
    if "settings" in accepted_params:
        query_kwargs["settings"] = read_options(parser, args, PRODUCTION_SETTINGS)

    result = query(
        create_session(f"starcast {args.name}"), args.data_dir, **query_kwargs
    )
    if args.result:
        overwrite_table(result, args.result)
    else:
        result.show(truncate=False)


def _build_parser(queries: Mapping[str, Callable]) -> ArgumentParser:
    summaries = (
        f"  {name}\n      {queries[name].__doc__.splitlines()[0]}" for name in queries
    )
    parser = ArgumentParser(
        prog="starcast-query",
        description=__doc__,
        epilog="\n".join(["queries:", *summaries]),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument(
        "--output", help="where a query that stores a table or model puts it"
    )
    parser.add_argument("--artifacts", help="where a job keeps its models and reports")
    parser.add_argument("--model-path", help="use this saved model and fit none")
    parser.add_argument(
        "--parallelism", type=int, help="how many fits of a search run at once"
    )
    parser.add_argument(
        "--result", help="save the result here as Parquet and do not print it"
    )
    add_options(parser, "model settings", PRODUCTION_SETTINGS)
    return parser


if __name__ == "__main__":
    main()
