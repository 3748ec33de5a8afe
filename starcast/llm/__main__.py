"""Run one of the corpus reports: ``python -m starcast.llm NAME TABLES``."""

from starcast.catalog import collect_queries
from starcast.cli.query import main
from starcast.llm import queries

main(queries=collect_queries(queries))
