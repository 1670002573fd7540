"""Test operators that broadcast a model on workers without the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import rollcall

JOB = """
import sys
from importlib.util import find_spec

_, library_dir, data_dir = sys.argv
sys.path.insert(0, library_dir)
from rollcall.llm import queries
from rollcall.session import get_session

settings = {"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}
spark = get_session("bare workers", settings | {"spark.ui.enabled": "false"})
assert spark.sparkContext.parallelize(["rollcall"], 1).map(find_spec).collect() == [None]
n_documents = queries.read(spark, data_dir, "documents").count()
for query in (queries.document_languages, queries.packed_sequences, queries.quality_scores):
    assert len({row.doc_id for row in query(spark, data_dir).collect()}) == n_documents
"""


def test_broadcast_models_run_without_package_on_workers(tmp_path, small_data_dir):
    command = [
        sys.executable,
        "-c",
        JOB,
        Path(rollcall.__file__).parents[1],
        small_data_dir,
    ]
    environment = {
        key: value for key, value in os.environ.items() if key != "PYTHONPATH"
    }
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
