"""DuckDB SQL reference queries for the distance jobs."""

from flockwise.plans.tables_sql import centre_set_sql, distance, points_sql

_PERSONS = points_sql("person_profiles")

DISTANCE_TO_PROFILE = f"""
    SELECT reading_id, revision, r.person_id,
           if(isfinite({distance("r", "p")}), sqrt({distance("r", "p")}), NULL) AS distance
    FROM pco2_readings r LEFT JOIN person_profiles p ON r.person_id = p.person_id"""

SUCCESSIVE_TRACE_DISTANCES = """
    SELECT trace_id, person_id, previous_id,
           if(len(coords) = len(earlier) AND list_count(squares) = len(coords) AND isfinite(list_sum(squares)),
              sqrt(list_sum(squares)), NULL) AS distance
    FROM (SELECT *, [(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(coords, earlier)] AS squares
          FROM (SELECT *, if(person_id IS NULL, NULL, lag(trace_id) OVER history) AS previous_id,
                       if(person_id IS NULL, NULL, lag(coords) OVER history) AS earlier
                FROM pco2_traces WINDOW history AS (PARTITION BY person_id ORDER BY trace_id)))"""

STUDY_PAIRWISE_DISTANCES = f"""
    SELECT study_id, a.person_id AS left_id, b.person_id AS right_id, sqrt({distance("a", "b")}) AS distance
    FROM {_PERSONS} a JOIN {_PERSONS} b USING (study_id)"""

ANCHOR_DISTANCE_MATRIX = f"""
    SELECT 'point_' || person_id AS point_id,
           {", ".join(f"min(gap) FILTER (cluster = {cluster_id}) AS point_{cluster_id}" for cluster_id in range(8))}
    FROM (SELECT person_id, cluster, sqrt({distance("p", "c")}) AS gap
          FROM {_PERSONS} p JOIN {centre_set_sql()} c USING (fit))
    GROUP BY person_id"""

CENTROID_DISTANCES = f"""
    SELECT person_id, cluster, sqrt({distance("p", "c")}) AS distance,
           row_number() OVER (PARTITION BY person_id ORDER BY distance, cluster)::INT AS nearness
    FROM {_PERSONS} p JOIN {centre_set_sql("proposed")} c USING (fit)"""

NEAREST_NEIGHBOURS = f"""
    SELECT person_id, generate_subscripts(found, 1)::INT AS nearness, unnest(found, recursive := true)
    FROM (SELECT person_id,
                 arg_min({{'neighbour_id': other, 'distance': sqrt(square)}}, (round(square, 6), other), 3) AS found
          FROM (SELECT a.person_id, b.person_id AS other, {distance("a", "b")} AS square
                FROM {_PERSONS} a JOIN {_PERSONS} b ON a.person_id != b.person_id)
          GROUP BY person_id)"""
