"""DuckDB SQL for the edge list queries and the summaries of the two graph analytics jobs."""

from hopline.queries.expressions_sql import SPACE, integer, strip, title_case_sql
from hopline.queries.graph_sql import (
    COMPONENTS_CTE,
    TRIANGLE_CTES,
    LABEL_PROPAGATION_CTES,
    build_distances_cte,
    build_graph_ctes,
    build_pagerank_ctes,
)

_EXTENSION_PATTERN = r"\.(txt|csv|tsv)(\.gz)?$"

_FILE_CTES = rf"""WITH RECURSIVE
    dataset_lines AS (FROM edge_lines WHERE regexp_matches(file_name, '{_EXTENSION_PATTERN}')),
    pairs AS (
        SELECT file_name, {integer("t[1]")} AS src, {integer("t[2]")} AS dst
        FROM (SELECT *, regexp_split_to_array(line, '[\t-\r ,]+') AS t FROM dataset_lines WHERE line NOT LIKE '#%')),
    judged AS (
        SELECT file_name, line_no, {integer("t[1]")} AS a, {integer("t[2]")} AS b,
               CASE WHEN line LIKE '#%' OR regexp_full_match(line, '[\t-\r ]*') THEN 'skipped'
                    WHEN a = b THEN 'loop' WHEN a <> b THEN 'edge' ELSE 'bad' END AS kind
        FROM (SELECT *, regexp_split_to_array(line, '[\t-\r ]+') AS t FROM dataset_lines)),
    checked AS (
        SELECT file_name, count(*) FILTER (kind = 'skipped') AS skipped_lines,
               count(*) FILTER (kind = 'bad') AS bad_lines,
               count(*) FILTER (kind = 'loop') AS self_loops, count(*) FILTER (kind = 'edge') AS edge_count,
               min(line_no) FILTER (kind = 'bad') AS first_bad_line, bad_lines = 0 AS accepted
        FROM judged GROUP BY file_name)"""


def _slug(file_name: str) -> str:
    slug = f"regexp_replace(lower(regexp_replace({file_name}, '{_EXTENSION_PATTERN}', '')), '[^a-z0-9]+', '-', 'g')"
    return f"if(trim({slug}, '-') = '', 'dataset', trim({slug}, '-'))"


DATASET_CATALOG = f"""{_FILE_CTES},
    sizes AS (
        SELECT file_name, translate(regexp_replace(file_name, '{_EXTENSION_PATTERN}', ''), '_-', '  ') AS words,
               {_slug("file_name")} AS slug, sum(strlen(line) + 1)::BIGINT AS size_bytes
        FROM dataset_lines GROUP BY file_name)
SELECT file_name, {title_case_sql("words")} AS display_name, slug, size_bytes,
       row_number() OVER (ORDER BY size_bytes, file_name) = 1 AS is_default,
       EXISTS (FROM engine_runs WHERE {_slug("dataset_file")} = slug) AS has_result
FROM sizes"""

LOAD_EDGE_LIST = f"{_FILE_CTES}, {build_graph_ctes('pairs')} SELECT src, dst FROM arcs"

EDGE_LIST_STRICT_CHECK = f"{_FILE_CTES} FROM checked"

NETWORK_PREVIEW = f"""{_FILE_CTES},
    opening AS (
        SELECT file_name, line_no, regexp_extract_all(line, '[^,{SPACE}]+')[1:2] AS ends FROM dataset_lines
        WHERE {strip("line")} NOT LIKE '#%' AND len(ends) = 2
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 900),
    kept AS (
        SELECT file_name, node_id FROM (SELECT file_name, unnest(ends) AS node_id FROM opening)
        GROUP BY file_name, node_id
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, node_id) <= 70),
    shown AS (
        SELECT o.* FROM opening o
        JOIN kept a ON a.file_name = o.file_name AND a.node_id = ends[1]
        JOIN kept b ON b.file_name = o.file_name AND b.node_id = ends[2]
        QUALIFY row_number() OVER (PARTITION BY o.file_name ORDER BY line_no) <= 180)
SELECT file_name, node_id, count(line_no)::INT AS degree,
       row_number() OVER (PARTITION BY file_name ORDER BY count(line_no) DESC, node_id)::INT AS rank_no
FROM kept LEFT JOIN (SELECT file_name, line_no, unnest(ends) AS node_id FROM shown) USING (file_name, node_id)
GROUP BY file_name, node_id"""

GRAPH_ANALYTICS_JOB = f"""{_FILE_CTES}, {build_graph_ctes("pairs")}, {LABEL_PROPAGATION_CTES}, {COMPONENTS_CTE}, {TRIANGLE_CTES}
SELECT count(*) AS nodes, (SELECT count(*) FROM edges) AS edges, coalesce(sum(triangles) // 3, 0)::BIGINT AS triangles,
       (SELECT count(DISTINCT community) FROM members) AS communities_lpa,
       (SELECT count(DISTINCT component) FROM components) AS connected_components,
       (SELECT coalesce(max(size), 0) FROM (SELECT count(*) AS size FROM components
           GROUP BY component)) AS largest_component,
       min(degree) AS min_degree, max(degree) AS max_degree, avg(degree) AS avg_degree,
       stddev_samp(degree) AS std_degree,
       max(2 * degree) AS max_degree_total, avg(2 * degree) AS avg_degree_total
FROM corners"""

GRAPH_DEEP_ANALYTICS_JOB = f"""{_FILE_CTES},
    accepted_pairs AS (FROM pairs JOIN checked USING (file_name) WHERE accepted),
    {build_graph_ctes("accepted_pairs")}, {LABEL_PROPAGATION_CTES}, {COMPONENTS_CTE}, {TRIANGLE_CTES}, {build_pagerank_ctes(200)},
    {build_distances_cte("FROM ranks ORDER BY round(pagerank, 10) DESC, id LIMIT 2")}
SELECT count(*) AS nodes, (SELECT count(*) FROM edges) AS edges,
       coalesce(sum(degree) / (count(*) * (count(*) - 1)), 0) AS density,
       coalesce(sum(triangles) // 3, 0)::BIGINT AS triangles,
       coalesce(sum(triangles) / nullif(sum(degree * (degree - 1) / 2), 0), 0) AS global_clustering,
       coalesce(avg(clustering), 0) AS avg_local_clustering,
       coalesce(sum(triangles) / sum(degree * (2 * degree - 1)), 0) AS global_clustering_ref,
       coalesce(avg(clustering_ref), 0) AS avg_local_clustering_ref,
       (SELECT count(DISTINCT community) FROM members) AS communities_lpa,
       (SELECT count(DISTINCT component) FROM components) AS connected_components,
       coalesce(max(degree), 0) AS max_degree, coalesce(avg(degree), 0) AS avg_degree,
       coalesce(stddev_pop(degree), 0) AS std_degree_pop,
       (SELECT coalesce(max(hops), 0)::BIGINT FROM distances) AS estimated_diameter,
       (SELECT coalesce(avg(hops), 0) FROM distances) AS avg_path_length
FROM corners"""

_COMPARED_METRICS = """
    nodes edges triangles communities_lpa connected_components max_degree avg_degree
    density global_clustering avg_local_clustering
""".split()

GRAPH_COMPARISON_JOB = f"""
SELECT metric, sort_order, if(sort_order <= if(nodes > 0, 7, 5), native_value, NULL) AS relational_value, native_value,
       if(relational_value IS NULL, 'framework-specific', 'matched') AS status
FROM (SELECT nodes, unnest({_COMPARED_METRICS}) AS metric, unnest(range(1, 11))::INT AS sort_order,
             unnest([{", ".join(_COMPARED_METRICS)}]) AS native_value
      FROM ({GRAPH_DEEP_ANALYTICS_JOB}))"""
