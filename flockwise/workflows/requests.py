"""Run a batch of clustering requests."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from flockwise.errors import InvalidRequest, InvalidSeeding
from flockwise.functions.columns import CLUSTER, columns
from flockwise.model import ClusterModel
from flockwise.operators.features import check_features
from flockwise.operators.fitting import check_method, cluster
from flockwise.runtime import collect_at_most, create_local_df, run_concurrently
from flockwise.workflows.results import CENTRE_DISTANCE, store_clustering

log = logging.getLogger(__name__)

MAX_REQUESTS = 100_000
# Valid centroid_method values for the "own" method. All three select farthest-first initialisation.
CENTROID_METHODS = (None, "k-mean++", "farthest_first")


def run_requests(
    requests: DataFrame,
    df: DataFrame,
    key_col: str,
    allowed_features: Sequence[str],
    output_path: str,
) -> DataFrame:
    """Fit a model on ``df`` for each ``(request_id, method_name, centroid_method, k, features)`` request.

    Requests may only use ``allowed_features``. Labels and centres are written to ``request_<id>`` under
    ``output_path``. An invalid request reports its error in ``status`` and does not stop the others.
    Returns ``(request_id, status, n_points, raw_cost, scaled_cost)``, with the cost in ``scaled_cost``
    if the features were scaled and in ``raw_cost`` otherwise.
    """
    spark = df.sparkSession

    def process_request(request: Row) -> tuple:
        try:
            model = _fit_request(request, df, key_col, allowed_features)
        except InvalidRequest as exc:
            log.info("refused request %s: %s", request.request_id, exc)
            return request.request_id, exc.status, None, None, None
        labels = store_clustering(
            df, model, f"{output_path}/request_{request.request_id}"
        ).labels
        n_points, cost = labels.selectExpr(
            f"count({CLUSTER})", f"sum(pow({CENTRE_DISTANCE}, 2))"
        ).collect()[0]
        return (
            request.request_id,
            "ok",
            n_points,
            *((None, cost) if model.scaling else (cost, None)),
        )

    rows = run_concurrently(
        spark, process_request, collect_at_most(requests, MAX_REQUESTS, "requests")
    )
    return create_local_df(
        spark,
        rows,
        "request_id bigint, status string, n_points bigint, raw_cost double, scaled_cost double",
    )


def _fit_request(
    request: Row, df: DataFrame, key_col: str, allowed_features: Sequence[str]
) -> ClusterModel:
    check_method(request.method_name)
    check_features(df.select(columns(allowed_features)), request.features)
    if request.method_name == "own" and request.centroid_method not in CENTROID_METHODS:
        raise InvalidSeeding(
            f"centroid_method must be one of {CENTROID_METHODS}, got {request.centroid_method!r}"
        )
    return cluster(
        df,
        key_col,
        request.features,
        request.k,
        request.method_name,
        skip_unusable=True,
    )
