"""Command-line options generated from the fields of a settings dataclass."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from dataclasses import asdict, replace
from typing import TypeVar

Settings = TypeVar("Settings")


def add_options(parser: ArgumentParser, title: str, defaults: Settings) -> None:
    """Add one option for each field of the dataclass ``defaults``."""
    group = parser.add_argument_group(title, f"see {type(defaults).__module__}")
    for name, default in asdict(defaults).items():
        option = f"--{name.replace('_', '-')}"
        if isinstance(default, bool):
            group.add_argument(option, action="store_true")
        else:
            group.add_argument(
                option, type=type(default), default=default, help=f"[{default}]"
            )


def read_options(
    parser: ArgumentParser, args: Namespace, defaults: Settings
) -> Settings:
    """Return a copy of ``defaults`` with command-line overrides, or exit if they are invalid."""
    try:
        return replace(
            defaults, **{name: getattr(args, name) for name in asdict(defaults)}
        )
    except ValueError as error:
        parser.error(str(error))
