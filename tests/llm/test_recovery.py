"""Test the corpus operators' cluster requirements: shared storage and self-contained tasks."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from tallyhouse.llm.queries import BYTE_TOKENIZER
from tallyhouse.llm.tables import stored
from tallyhouse.llm.token_counts import TokenCounter
from tallyhouse.llm.tokenizing import resolve_tokenizer_path
from tallyhouse.scratch import get_shared_folder


def test_materialized_dataframe_depends_only_on_shared_storage(spark):
    materialized_df = stored(spark.range(100).repartition("id").distinct())
    shared_dir = get_shared_folder(spark).path.removeprefix("file:")
    assert all(shared_dir in path for path in materialized_df.inputFiles())
    assert (
        "Exchange"
        not in materialized_df._jdf.queryExecution().executedPlan().toString()
    )
    assert materialized_df.count() == 100


def test_pickled_task_runs_without_library_installed(tmp_path):
    counter = TokenCounter(resolve_tokenizer_path(BYTE_TOKENIZER))
    pickled_task = cloudpickle.dumps(lambda: counter(pa.array(["two words"]))[0])
    script = "import pickle, sys; sys.modules['tallyhouse'] = None"
    command = [
        sys.executable,
        "-c",
        f"{script}; print(pickle.load(sys.stdin.buffer)())",
    ]
    assert (
        subprocess.check_output(command, input=pickled_task, cwd=tmp_path).strip()
        == b"2"
    )
