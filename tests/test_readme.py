"""Test that the README lists every job and that its examples run."""

import re
from pathlib import Path

from cardtrail.cli import get_jobs

README = (Path(__file__).resolve().parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_lists_every_job():
    assert set(get_jobs()) <= set(re.findall(r"`(\w+)`", README))


def test_readme_examples_run(spark, awkward_dir, tmp_path, capsys):
    examples = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec("\n".join(examples), {"data_dir": awkward_dir, "store": str(tmp_path)})
    assert {"repeat_count", "best_score", "score"} <= set(
        re.findall(r"\w+", capsys.readouterr().out)
    )
