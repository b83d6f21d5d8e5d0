"""On empty tables, each job succeeds and matches its reference SQL (if any), unless it is expected to raise."""

import pytest

from flockwise.errors import InvalidClusterCount
from tests.odd_tables import write_empty_tables
from tests.support import assert_same_rows, run_sql
from tests.test_jobs_match_sql import JOBS, SQL_BY_JOB

JOBS_REQUIRING_HEADER = ["csv_to_cluster_scatter", "cluster_inferred_csv"]
JOBS_REQUIRING_POINTS = """
    oversampled_seeds lloyd_kmeans scaled_kmeans lloyd_cluster_statistics scaled_cluster_statistics
    scaled_centroid_table lloyd_pass_history trace_kmeans coreset_k_sweep best_of_restarts feature_pair_search
    cluster_stability spherical_kmeans soft_clusters customer_segments raw_versus_scaled_clusters lineitem_kmeans
    lloyd_parallel_coordinates scaled_cluster_scatter save_model_and_score
""".split()
EXPECTED_ERRORS = dict.fromkeys(
    JOBS_REQUIRING_HEADER, FileNotFoundError
) | dict.fromkeys(JOBS_REQUIRING_POINTS, InvalidClusterCount)


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(job, data_dir, name):
    if name in EXPECTED_ERRORS:
        assert isinstance(job.exception(), EXPECTED_ERRORS[name])
    elif name in SQL_BY_JOB:
        assert_same_rows(job.result(), run_sql(data_dir, SQL_BY_JOB[name]))
    else:
        job.result()
