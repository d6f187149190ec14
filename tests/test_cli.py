from __future__ import annotations

import inspect

import pytest

from linemill import cli
from tests.model import sorted_lines, stored_lines


@pytest.fixture
def run(spark):
    return lambda *args: cli.main(list(map(str, args)))


def test_generate_sort_and_verify(run, tmp_path):
    generated_path = tmp_path / "made"
    sorted_path = tmp_path / "sorted"
    assert (
        run("generate", generated_path, "--lines", 50, "--text", "b", "--text", "a")
        == 0
    )
    assert run("sort", generated_path, sorted_path) == 0
    assert len(stored_lines(sorted_path)) == 50 and stored_lines(
        sorted_path
    ) == sorted_lines(stored_lines(generated_path))
    assert run("verify", generated_path, sorted_path) == 0
    assert run("verify", sorted_path, generated_path) == 1


def test_invalid_argument_prints_error(run, tmp_path, capsys):
    assert run("merge", tmp_path / "absent", tmp_path / "out") == 1
    assert "absent" in capsys.readouterr().err


@pytest.mark.parametrize("command", cli._COMMANDS)
def test_command_arguments_match_job_signature(command):
    job, _, arg_names = cli._COMMANDS[command]
    argv = ["1" for name in arg_names if not name.startswith("--")] + (
        ["--lines", "1"] if "--lines" in arg_names else []
    )
    kwargs = vars(cli._parser().parse_args([command, *argv]))
    del kwargs["job"], kwargs["master"]
    inspect.signature(job).bind("spark", **kwargs)
