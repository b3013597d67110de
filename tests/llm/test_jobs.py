"""Test the jobs on the shared dataset against reference SQL and held-out accuracy thresholds."""

import os
import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import shelfrank
from shelfrank.llm import jobs, jobs_sql
from tests.support import assert_tables_equal, rows
from tests.test_executor_loss import losing_the_executor


def query_as_arrow(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (jobs.find_exact_copies, jobs_sql.EXACT_DUPLICATES_SQL),
        (jobs.archive_pages, jobs_sql.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact-copies", "archives"],
)
def test_job_matches_reference_sql_after_shuffle_output_loss(
    spark, market, job, definition
):
    with losing_the_executor(spark):
        actual = job(spark, market).toArrow()
    assert_tables_equal(actual, query_as_arrow(market, definition))


def test_predicts_languages_without_held_out_labels(spark, market, tmp_path):
    docs_pdf = pd.read_parquet(f"{market}/documents.parquet")
    is_held_out = docs_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    docs_pdf.assign(lang=docs_pdf.lang.mask(is_held_out, "hidden")).to_parquet(
        tmp_path / "documents.parquet"
    )
    result_pdf = docs_pdf.merge(jobs.predict_languages(spark, str(tmp_path)).toPandas())
    assert result_pdf.held_out.equals(is_held_out) and "hidden" not in set(
        result_pdf.lang_pred
    )
    assert (result_pdf.lang_pred == result_pdf.lang)[
        is_held_out
    ].mean() > 0.98 and result_pdf.rejected.mean() < 0.02


def test_embedding_search_recall_is_at_least_90_percent(spark, market):
    embeddings = (
        pd.read_parquet(f"{market}/embeddings.parquet").set_index("vec_id").embedding
    )
    result_pdf = jobs.search_embeddings(spark, market).toPandas()
    vectors = np.stack(embeddings)
    hits = [
        neighbours.vec_id.isin(
            embeddings.index[
                np.linalg.norm(vectors - embeddings[query_id], axis=1).argsort()[:11]
            ]
        )
        for query_id, neighbours in result_pdf.groupby("query_id")
    ]
    assert (
        len(result_pdf) == 10 * sum(embeddings.index % 100 == 0)
        and np.mean(hits) >= 0.9
    )


def test_cli_runs_without_package_installed_on_executors(spark, market, tmp_path):
    project_root = str(Path(shelfrank.__file__).parents[1])
    script = (
        f"import runpy, sys; sys.path.append({project_root!r}); "
        "runpy.run_module('shelfrank.llm', run_name='__main__')"
    )
    cli_args = [
        "pack_token_files",
        "--data-dir",
        market,
        "--output-dir",
        "out",
        "--save",
        "saved",
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", script, *cli_args]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True)
    _, offsets, lengths, _ = zip(*rows(spark.read.parquet(str(tmp_path / "saved"))))
    assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and list(
        tmp_path.glob("out/*.zst")
    )


def test_jobs_module_imports_without_duckdb():
    script = "import sys; sys.modules['duckdb'] = None; import shelfrank.llm.jobs"
    project_root = Path(shelfrank.__file__).parents[1]
    subprocess.run([sys.executable, "-c", script], cwd=project_root, check=True)
