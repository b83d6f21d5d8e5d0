"""Nearest-centroid classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit
from pyspark.sql.types import StructType

from flockwise.centres import Centres, max_centres
from flockwise.functions.columns import KEY, columns
from flockwise.model import ClusterModel
from flockwise.operators.features import check_new_columns, select_fit_points
from flockwise.operators.scaling import Scaling
from flockwise.runtime import collect_at_most, create_local_df


def nearest_centroid_classes(
    df: DataFrame, features: Sequence[str], class_col: str
) -> DataFrame:
    """Add ``predicted_class`` and the ``distance`` to its centroid, using features scaled to unit standard deviation.

    Centroids are computed from labelled rows, while scaling is fitted on all valid rows. Ties go to the
    first class in sort order. Both columns are null for rows with a null, NaN or infinite feature, and
    for every row if there are no labels.
    """
    check_new_columns(df, "predicted_class", "distance")
    class_type = df.schema[class_col].dataType
    scaling = Scaling.fit(df, features)
    train_df = select_fit_points(df, features, class_col).filter(col(KEY).isNotNull())
    class_means_df = train_df.groupBy(KEY).agg(*map(avg, scaling.scaled_columns()))
    class_means = sorted(
        collect_at_most(class_means_df, max_centres(features), "classes")
    )
    if not class_means:
        return df.withColumns(
            {
                "predicted_class": lit(None).cast(class_type),
                "distance": lit(None).cast("double"),
            }
        )
    model = ClusterModel(
        Centres.of(features, [row[1:] for row in class_means]), scaling=scaling
    )
    class_lookup_df = create_local_df(
        df.sparkSession,
        enumerate(row[0] for row in class_means),
        StructType().add("__class", "integer").add("predicted_class", class_type),
    )
    predictions_df = model.transform(df, "__class", "distance").join(
        broadcast(class_lookup_df), "__class", "left"
    )
    return predictions_df.select(*columns(df.columns), "predicted_class", "distance")
