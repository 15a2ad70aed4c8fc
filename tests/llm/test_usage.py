"""Tests for the package's README examples and command-line interface."""

import re
import runpy
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import catalog
from tallyhouse.llm import queries

README = (Path(queries.__file__).parent / "README.md").read_text("utf-8")


def test_readme_documents_every_job():
    assert all(f"| `{name}` |" in README for name in catalog.get_module_jobs(queries))


def test_readme_example_runs(spark, data_dir, capsys):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.S)
    exec(example, {"spark": spark, "data_dir": data_dir})
    assert "n_tokens" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_cli_passes_options_to_job(data_dir, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "pieces")
    arguments = [
        "packed_pieces",
        data_dir,
        "--capacity",
        "512",
        "--save-as",
        output_dir,
    ]
    monkeypatch.setattr(sys, "argv", ["tallyhouse.llm", *arguments])
    runpy.run_module("tallyhouse.llm", run_name="__main__")
    assert max(pq.read_table(output_dir)["length"].to_pylist()) == 512
