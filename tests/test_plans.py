"""Checks of every plan that a query executes, jobs that write included: no cartesian product
or nested-loop join, and no Python UDF."""

import json

import pytest

from helpers import scale_dir
from frameops.plans import graph, spatial, streams, text, validation

QUERIES = [
    text.corpus_tokens, text.keyword_counts_all_lists, text.keyword_index_all_lists, text.keyword_index_job,
    text.approx_keyword_file_counts, text.file_ranking_job, text.key_terms_per_file,
    graph.symmetrize, graph.adjacency_lists, graph.orient_edges, graph.descending_wedges, graph.vertex_degrees,
    graph.triangles_by_apex, graph.triangle_listing, graph.triangles_per_vertex, graph.clustering_coefficients,
    graph.approx_triangle_count, graph.triangle_count_job, graph.dense_communities_job, graph.shortest_distances,
    graph.multi_source_distances, graph.hop_distances, graph.distances_to_target, graph.relax_frontier,
    graph.reachability_summary, graph.shortest_distance_job, graph.shortest_path_job,
    spatial.point_extent, spatial.zone_extents, spatial.coincident_points, spatial.x_stripes,
    spatial.stripe_closest_pairs, spatial.closest_pair_per_group, spatial.pairs_within,
    spatial.closest_pair_job, spatial.approx_closest_pair, spatial.neighbor_cells, spatial.shared_cells,
    spatial.approx_x_quantiles, spatial.k_closest_pairs, spatial.nearest_neighbors,
    
    
    
    
    validation.parse_error_report,
    streams.corpus_ingest_stream, streams.keyword_counts_stream, streams.keyword_counts_by_day,
    streams.edge_stream_triangles, streams.grid_cells_stream_merge, streams.route_scoring_stream,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow"]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_executed_plan_has_a_pairwise_join_or_python_udf(spark, event_log, query):
    (log,) = event_log.iterdir()
    before = log.stat().st_size
    query(spark, scale_dir("odd")).write.format("noop").mode("overwrite").save()
    with log.open() as events:
        events.seek(before)
        plans = [json.loads(line)["physicalPlanDescription"] for line in events if '"physicalPlanDescription"' in line and line.endswith("\n")]
    assert plans
    assert not [(f, plan) for plan in plans for f in FORBIDDEN if f in plan]
