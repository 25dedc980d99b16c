"""DuckDB SQL for the graph metrics."""

from hopline.operators.graph.views import PALETTE


def build_graph_ctes(edge_table: str) -> str:
    """Build the ``edges``, ``arcs``, ``nodes`` and ``total`` CTEs from a table of ``(src, dst)`` rows."""
    return f"""
    edges AS MATERIALIZED (
        SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS weight
        FROM {edge_table} WHERE src <> dst GROUP BY 1, 2),
    arcs AS MATERIALIZED (FROM edges UNION ALL SELECT dst, src, weight FROM edges),
    nodes AS MATERIALIZED (SELECT src AS id, count(*) AS degree, sum(weight) AS strength FROM arcs GROUP BY src),
    total AS (SELECT count(*) AS n FROM nodes)"""


def build_pagerank_ctes(iterations: int) -> str:
    """Build the CTEs that compute ``ranks`` with the given number of PageRank iterations."""
    return f"""
    rank_history(step, id, pagerank) AS (
        SELECT 0, id, 1::DOUBLE FROM nodes
        UNION ALL
        SELECT step + 1, dst, 0.15 + 0.85 * sum(pagerank / degree)
        FROM rank_history JOIN nodes USING (id) JOIN arcs ON src = id WHERE step < {iterations} GROUP BY step, dst),
    ranks AS (SELECT id, pagerank FROM rank_history WHERE step = {iterations})"""


def build_distances_cte(sources_query: str, along: str = "arcs") -> str:
    """Build the ``distances`` CTE, a breadth-first search from each ``id`` returned by ``sources_query``."""
    return f"""
    distances(source, id, hops) USING KEY (source, id) AS (
        SELECT id, id, 0 FROM ({sources_query})
        UNION ALL
        SELECT DISTINCT d.source, dst, d.hops + 1 FROM distances d JOIN {along} ON src = d.id
        WHERE NOT EXISTS (FROM recurring.distances seen WHERE seen.source = d.source AND seen.id = dst))"""


SOCIAL_GRAPH_CTES = f"WITH RECURSIVE {build_graph_ctes('social_edges')}"

COMPONENTS_CTE = """
    components(id, component) USING KEY (id) AS (
        SELECT id, id FROM nodes
        UNION ALL
        SELECT dst, min(c.component) FROM components c JOIN arcs ON src = c.id
        JOIN recurring.components known ON known.id = dst WHERE c.component < known.component GROUP BY dst)"""

LABEL_PROPAGATION_CTES = """
    label_history(step, id, community) AS (
        SELECT 0, id, id FROM nodes
        UNION ALL
        SELECT step + 1, dst, first(community ORDER BY votes DESC, community)
        FROM (SELECT step, dst, community, count(*) AS votes FROM label_history JOIN arcs ON src = id
              WHERE step < 5 GROUP BY step, dst, community)
        GROUP BY step, dst),
    members AS MATERIALIZED (SELECT id, community FROM label_history WHERE step = 5)"""

TRIANGLE_CTES = """
    closed AS (
        SELECT ij.src AS i, ij.dst AS j, iq.dst AS q
        FROM arcs ij JOIN arcs iq ON iq.src = ij.src JOIN arcs qj ON qj.src = iq.dst AND qj.dst = ij.dst),
    corners AS (
        SELECT id, degree, count(i) // 2 AS triangles,
               if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering,
               triangles / (2 * degree * (2 * degree - 1) / 2) AS clustering_ref
        FROM nodes LEFT JOIN closed ON i = id GROUP BY id, degree)"""

NODE_DEGREES = f"""{SOCIAL_GRAPH_CTES}
SELECT id, degree, 2 * degree AS degree_total,
       (SELECT count(DISTINCT dst) FROM social_edges WHERE src = id AND dst <> src) AS out_degree,
       (SELECT count(DISTINCT src) FROM social_edges WHERE dst = id AND dst <> src) AS in_degree,
       degree / (n - 1) AS degree_centrality, 2 * degree / (n - 1) AS degree_centrality_ref
FROM nodes, total"""

DEGREE_DISTRIBUTION = f"""{SOCIAL_GRAPH_CTES},
    histogram AS (SELECT degree, count(*) AS node_count, count(*) / n AS share FROM nodes, total GROUP BY degree, n)
SELECT *, (SELECT if(count(*) >= 3, -regr_slope(ln(share), ln(degree)), NULL)
           FROM (FROM histogram ORDER BY degree OFFSET 1)) AS gamma
FROM histogram"""

PAGERANK_FIVE_ROUNDS = f"{SOCIAL_GRAPH_CTES}, {build_pagerank_ctes(5)} FROM ranks"

PAGERANK_CONVERGED = f"{SOCIAL_GRAPH_CTES}, {build_pagerank_ctes(200)} FROM ranks"

TRIANGLES_AND_CLUSTERING = f"{SOCIAL_GRAPH_CTES}, {TRIANGLE_CTES} FROM corners"

CONNECTED_COMPONENTS = f"""{SOCIAL_GRAPH_CTES}, {COMPONENTS_CTE}
SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size, component_size / n AS component_share
FROM components, total"""

LANDMARK_DISTANCES = f"""{SOCIAL_GRAPH_CTES}, {build_distances_cte("FROM nodes ORDER BY degree DESC, id LIMIT 3")}
SELECT id, source AS landmark, hops FROM distances"""

_DIRECTED_EDGES_CTE = "links AS MATERIALIZED (SELECT DISTINCT src, dst FROM social_edges WHERE src <> dst)"

DIRECTED_PAGERANK = f"""{SOCIAL_GRAPH_CTES}, {_DIRECTED_EDGES_CTE},
    shares AS MATERIALIZED (
        SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM links
        UNION ALL SELECT id, id, 0 FROM nodes),
    history(step, id, pagerank) AS (
        SELECT 0, id, 1::DOUBLE FROM nodes
        UNION ALL
        SELECT step + 1, dst, 0.15 + 0.85 * sum(pagerank * share)
        FROM history JOIN shares ON src = id WHERE step < 5 GROUP BY step, dst)
SELECT id, pagerank / avg(pagerank) OVER () AS pagerank FROM history WHERE step = 5"""

DIRECTED_LANDMARK_DISTANCES = f"""{SOCIAL_GRAPH_CTES}, {_DIRECTED_EDGES_CTE},
    {build_distances_cte("FROM nodes ORDER BY degree DESC, id LIMIT 3", along="links AS backwards(dst, src)")}
SELECT id, source AS landmark, hops FROM distances"""

CLOSENESS_SAMPLED = f"""{SOCIAL_GRAPH_CTES},
    sampled AS (
        SELECT id FROM nodes, total QUALIFY row_number() OVER (ORDER BY md5('42:' || id)) <= greatest(1, n // 10)),
    {build_distances_cte("FROM sampled")}
SELECT id, count(hops) AS reached_sources, coalesce(sum(hops), 0)::BIGINT AS total_hops,
       coalesce(pow(count(hops), 2) / ((n - 1) * sum(hops)), 0) AS closeness
FROM total, nodes LEFT JOIN (FROM distances WHERE hops > 0) USING (id) GROUP BY id, n"""

STRUCTURAL_HOLES = f"""{SOCIAL_GRAPH_CTES}, {TRIANGLE_CTES},
    indirect AS (SELECT i AS src, j AS dst, sum(1 / degree) AS share FROM closed JOIN nodes ON id = q GROUP BY i, j)
SELECT id, sum(pow(1 / degree + coalesce(share, 0) / degree, 2)) AS burt_constraint, 1 - burt_constraint AS broker_score
FROM arcs LEFT JOIN indirect USING (src, dst) JOIN nodes ON id = src GROUP BY id"""

HUB_SUBGRAPH = f"""{SOCIAL_GRAPH_CTES},
    hubs AS (SELECT id, degree, least(18, 4 + 0.2::DOUBLE * degree) AS size FROM nodes
        ORDER BY degree DESC, id LIMIT 400)
SELECT src, dst, row_number() OVER (ORDER BY src, dst)::INT AS edge_no,
       a.degree AS src_degree, b.degree AS dst_degree, a.size AS src_size, b.size AS dst_size
FROM edges JOIN hubs a ON a.id = src JOIN hubs b ON b.id = dst QUALIFY edge_no <= 1500"""

GRAPH_EXPORT_JOB = f"""{SOCIAL_GRAPH_CTES}, {LABEL_PROPAGATION_CTES}
SELECT id, 'User_' || id AS node_label, community, degree, least(20, 2 + 0.15::DOUBLE * degree) AS node_size,
       {PALETTE}[(community % 20 + 20) % 20 + 1] AS color,
       ('0x' || color[2:3])::INT AS color_r, ('0x' || color[4:5])::INT AS color_g, ('0x' || color[6:7])::INT AS color_b
FROM nodes JOIN members USING (id)"""
