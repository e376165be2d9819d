import re
from pathlib import Path

from cardtrail import llm


def test_readme_example_runs(spark, data_dir, tmp_path, capsys):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    exec(
        re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1],
        {"data_dir": data_dir, "store": str(tmp_path)},
    )
    assert "n_tokens" in capsys.readouterr().out and any(
        tmp_path.glob("tokens/*.tokens")
    )
