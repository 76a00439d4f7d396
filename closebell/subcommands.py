"""Command lines made from plain functions of a session and named options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from closebell.session import build_session


def parser_for(
    program: str,
    description: str,
    commands: Iterable[Callable],
    options: Mapping[str, dict],
) -> argparse.ArgumentParser:
    """One subcommand per function, with one of ``options`` for each of its parameters after the session."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _session, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                required=parameter.default is parameter.empty,
                **options[parameter.name],
            )
    return parser


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Start a session and call the subcommand that ``argv`` names."""
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("closebell").setLevel(logging.INFO)
    command = arguments.pop("command")
    command(build_session(), **arguments)
