"""Command-line interface for the report jobs: ``python -m linkset COMMAND INPUT OUTPUT ...``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException

from linkset.jobs import reports
from linkset.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    command = options.pop("command")
    try:
        job(build_session(f"linkset {command}"), **options)
    except (ValueError, FileExistsError, PySparkException) as error:
        print(f"linkset {command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkset", description="Graph and set-similarity reports from text files."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable, summary: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job)
        command.add_argument(
            "input_path", metavar="INPUT", help="a text file or a folder of them"
        )
        command.add_argument(
            "output_path", metavar="OUTPUT", help="a folder that does not exist"
        )
        command.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )
        return command

    means_cmd = add_command(
        "incoming-means", reports.report_incoming_means, "mean length of incoming edges"
    )
    ranking_cmd = add_command(
        "outgoing-ranking",
        reports.report_outgoing_ranking,
        "nodes by mean outgoing edge length",
    )
    paths_cmd = add_command(
        "shortest-paths", reports.report_shortest_paths, "shortest paths to one node"
    )
    paths_cmd.add_argument(
        "target", metavar="TARGET", type=int, help="the node that all paths end at"
    )
    paths_cmd.add_argument(
        "--per-file", action="store_true", help="treat each file as its own graph"
    )
    count_cmd = add_command(
        "reachable-count", reports.report_reachable_count, "nodes reached from one node"
    )
    count_cmd.add_argument(
        "source", metavar="SOURCE", type=int, help="the node to start from"
    )
    pairs_cmd = add_command(
        "similar-sets",
        reports.report_similar_sets,
        "pairs of sets by Jaccard similarity",
    )
    pairs_cmd.add_argument(
        "threshold", metavar="THRESHOLD", help="in (0, 1], such as 0.85 or 2/3"
    )
    for command in (means_cmd, ranking_cmd, paths_cmd, pairs_cmd):
        command.add_argument(
            "--single-file", action="store_true", help="write one part file"
        )
    return parser
