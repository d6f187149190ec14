"""Command-line interface: ``python -m linemill <command>``."""

from __future__ import annotations

import argparse
import sys
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linemill.functions.draws import DEFAULT_SEED
from linemill.functions.ordering import ORDERS
from linemill.functions.shards import DEFAULT_SHARDS
from linemill.jobs.benchmark import STANDARD_WORKLOADS, benchmark_sort
from linemill.jobs.concat import concat_to_file
from linemill.jobs.encodings import sort_mixed_encodings
from linemill.jobs.generate import generate_file, generate_shards, generate_then_sort
from linemill.jobs.in_place import sort_in_place
from linemill.jobs.patch import apply_patch, make_patch
from linemill.jobs.repair import repair_pieces, write_pieces
from linemill.jobs.resumable import (
    DEFAULT_RANGES,
    generate_file_resumable,
    sort_file_resumable,
)
from linemill.jobs.sort import SortReport, merge_files, sort_each_file, sort_file
from linemill.jobs.sync import sync_sorted_folder
from linemill.jobs.verification import VerificationError, verify_sorted
from linemill.session import build_session
from linemill.sources.filesystem import require_no_overlap
from linemill.streaming.folder import FolderSorter
from linemill.streaming.inbox import watch_text

_MAX_DISPLAY_ROWS = 100

# Each argument's ``dest`` matches the name of the job parameter it is passed to.
_ARGUMENTS = {
    "input_path": {"help": "a text file, or a folder of them"},
    "input_paths": {"nargs": "+", "help": "text files, or folders of them"},
    "output_path": {"help": "the folder of the result"},
    "dataset_path": {"help": "the folder of the pieces"},
    "generated_path": {"help": "the folder of the generated lines"},
    "sorted_path": {"help": "the folder of the sorted lines"},
    "old_path": {"help": "the sorted dataset as it was"},
    "new_path": {"help": "the sorted dataset as it is now"},
    "patch_path": {"help": "the folder of the patch"},
    "copy_path": {"help": "a copy of the old dataset"},
    "line_counts": {
        "nargs": "*",
        "type": int,
        "default": STANDARD_WORKLOADS,
        "help": "default: %(default)s",
    },
    "--lines": {
        "dest": "total",
        "type": int,
        "required": True,
        "help": "how many lines to make",
    },
    "--shards": {
        "type": int,
        "default": DEFAULT_SHARDS,
        "help": "default: %(default)s",
    },
    "--seed": {"type": int, "default": DEFAULT_SEED, "help": "default: %(default)s"},
    "--text": {
        "dest": "texts",
        "action": "append",
        "help": "a text to draw from; repeat it for several",
    },
    "--order": {
        "choices": ORDERS,
        "default": ORDERS[0],
        "help": "how texts compare; default: %(default)s",
    },
    "--crlf": {
        "dest": "line_sep",
        "action": "store_const",
        "const": "\r\n",
        "default": "\n",
        "help": "end with CRLF",
    },
    "--part-bytes": {
        "type": int,
        "help": "input per task; by default it follows the size of the input",
    },
    "--ranges": {
        "type": int,
        "default": DEFAULT_RANGES,
        "help": "steps to work in; default: %(default)s",
    },
    "--pieces": {"type": int, "default": 64, "help": "default: %(default)s"},
    "--trust-times": {
        "action": "store_true",
        "help": "do not read files of unchanged size and time",
    },
    "--pause": {
        "type": float,
        "help": "seconds between looks; without it, take in what has landed and stop",
    },
}


def _watch(
    spark: SparkSession, input_path: str, output_path: str, pause: float | None
) -> None:
    sorter = FolderSorter(spark, require_no_overlap(spark, output_path, [input_path]))
    sorter.catch_up(watch_text(spark, input_path))
    while pause is not None:
        time.sleep(pause)
        sorter.catch_up(watch_text(spark, input_path))


_GENERATE_ARGS = ("--lines", "--shards", "--seed")
_SORT_ARGS = ("output_path", "--order", "--crlf", "--part-bytes")

_COMMANDS = {
    "generate": (
        generate_file,
        "write a file of random lines",
        ("output_path", *_GENERATE_ARGS, "--text"),
    ),
    "generate-shards": (
        generate_shards,
        "the same, in a folder per shard",
        ("output_path", *_GENERATE_ARGS, "--text"),
    ),
    "generate-resumable": (
        generate_file_resumable,
        "generate, going on after a stop",
        ("output_path", *_GENERATE_ARGS),
    ),
    "generate-then-sort": (
        generate_then_sort,
        "do both",
        ("generated_path", "sorted_path", *_GENERATE_ARGS),
    ),
    "sort": (sort_file, "sort by text, then number", ("input_path", *_SORT_ARGS)),
    "sort-resumable": (
        sort_file_resumable,
        "sort, going on after a stop",
        ("input_path", "output_path", "--ranges"),
    ),
    "sort-in-place": (
        sort_in_place,
        "replace a dataset by its sorted version",
        ("input_path",),
    ),
    "sort-each": (
        sort_each_file,
        "sort every file of a folder on its own",
        ("input_path", "output_path"),
    ),
    "sort-encodings": (
        sort_mixed_encodings,
        "sort UTF-8, UTF-16 and UTF-32 files",
        ("input_path", "output_path"),
    ),
    "sort-pieces": (
        write_pieces,
        "sort into pieces that can be repaired",
        ("input_path", "dataset_path", "--pieces"),
    ),
    "repair": (
        repair_pieces,
        "make lost or damaged pieces again",
        ("input_path", "dataset_path"),
    ),
    "merge": (
        merge_files,
        "merge datasets into one sorted dataset",
        ("input_paths", *_SORT_ARGS),
    ),
    "concat": (
        concat_to_file,
        "join datasets in the given order",
        ("input_paths", "output_path", "--crlf"),
    ),
    "sync": (
        sync_sorted_folder,
        "sort each new or changed file",
        ("input_path", "output_path", "--trust-times"),
    ),
    "make-patch": (
        make_patch,
        "store how two sorted datasets differ",
        ("old_path", "new_path", "patch_path"),
    ),
    "apply-patch": (
        apply_patch,
        "bring a copy up to date",
        ("patch_path", "copy_path"),
    ),
    "verify": (
        verify_sorted,
        "check that an output is the sorted input",
        ("input_path", "output_path"),
    ),
    "watch": (
        _watch,
        "keep all files that land in a folder sorted",
        ("input_path", "output_path", "--pause"),
    ),
    "benchmark": (benchmark_sort, "time generating and sorting", ("line_counts",)),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "linemill",
        description="Very large files of '<number>. <text>' lines, on Spark.",
    )
    parser.add_argument(
        "--master", help="such as 'local[8]'; by default, what spark-submit chose"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, (job, description, arguments) in _COMMANDS.items():
        command = commands.add_parser(name, help=description, description=description)
        command.set_defaults(job=job)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Print a message and return 1 on an argument, I/O or verification error."""
    arguments = vars(_parser().parse_args(argv))
    job = arguments.pop("job")
    master = arguments.pop("master")
    try:
        report = job(build_session(master), **arguments)
    except (ValueError, OSError, VerificationError) as error:
        print(f"linemill: {error}", file=sys.stderr)
        return 1
    if isinstance(report, DataFrame):
        report.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(report, SortReport):
        print(
            f"kept {report.kept_count} lines, dropped {report.dropped_count} malformed ones"
        )
    return 0
