"""Tests that the Python examples in the README run as written."""

import re
import shutil
from pathlib import Path

from fleetlife.sources.tables import get_table_path

README = Path(__file__).resolve().parents[1] / "README.md"


def test_examples_run(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(get_table_path(awkward_dir, "live_readings"), input_dir)
    namespace = {"spark": spark, "data_dir": awkward_dir}
    namespace |= {"inbox": str(input_dir), "folder": str(tmp_path / "means")}
    for example in re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL):
        exec(example, namespace)
    assert not namespace["predictions"].dropna(subset=["prediction"]).isEmpty()
    assert not namespace["current_means"].isEmpty()
