"""Tests that the README example and the CLI work as documented."""

import re
from pathlib import Path

import pandas as pd

from fleetlife import llm
from fleetlife.llm.__main__ import main


def test_readme_example_runs(spark, sample_dir, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark, "data_dir": sample_dir, "out": str(tmp_path)})
    counts, shards = (
        pd.read_parquet(tmp_path / name) for name in ("counted", "shards")
    )
    assert sorted(shards.doc_id) == sorted(counts.doc_id) and shards.shard.nunique() > 1


def test_cli_writes_job_result(spark, sample_dir, sample_documents, tmp_path):
    main(["token_counts", f"--data={sample_dir}", f"--result={tmp_path}/counts"])
    assert (
        sorted(pd.read_parquet(tmp_path / "counts").doc_id)
        == sample_documents.index.tolist()
    )
