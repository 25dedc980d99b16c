"""DuckDB SQL for the label propagation community metrics."""

from hopline.queries.graph_sql import LABEL_PROPAGATION_CTES, SOCIAL_GRAPH_CTES

_COMMUNITY_CTES = f"""{SOCIAL_GRAPH_CTES}, {LABEL_PROPAGATION_CTES},
    labelled AS (FROM nodes JOIN members USING (id)),
    sizes AS (SELECT community, count(*) AS size, sum(strength) AS volume FROM labelled GROUP BY community),
    ties AS (
        SELECT src, weight, a.community AS home, b.community AS other, a.strength * b.strength AS product
        FROM arcs JOIN labelled a ON a.id = src JOIN labelled b ON b.id = dst)"""

LABEL_PROPAGATION = f"""{_COMMUNITY_CTES}
SELECT id, community, size AS community_size FROM members JOIN sizes USING (community)"""

PARTITION_MODULARITY = f"""{_COMMUNITY_CTES},
    mass AS (SELECT sum(weight) AS m FROM edges),
    inside AS (
        SELECT sum(weight / 2 / m) AS share, sum((weight - product / (2 * m)) / 2 / m) AS adjacent_only
        FROM ties, mass WHERE home = other)
SELECT count(*) AS communities, coalesce(max(size), 0) AS largest_size,
       count(*) FILTER (size > 10) AS over_ten, count(*) FILTER (size = 1) AS singletons,
       coalesce(max(coalesce(share, 0)) - sum(pow(volume / (2 * m), 2)), 0) AS modularity,
       coalesce(max(adjacent_only), 0) AS modularity_ref
FROM sizes, mass, inside"""

COMMUNITY_PROFILES = f"""{_COMMUNITY_CTES},
    counted AS (
        SELECT home AS community, count(*) FILTER (home = other) // 2 AS internal_edges,
               count(*) FILTER (home <> other) AS boundary_edges
        FROM ties GROUP BY home),
    degrees AS (SELECT community, avg(degree) AS avg_degree, max(degree) AS max_degree FROM labelled GROUP BY community)
SELECT community, size AS member_count, internal_edges, boundary_edges, boundary_edges // 2 AS external_edges,
       if(size = 1, 0, internal_edges / (size * (size - 1) / 2)) AS density, avg_degree, max_degree,
       internal_edges / (SELECT count(*) FROM edges) AS coverage,
       boundary_edges / (2 * internal_edges + boundary_edges) AS conductance
FROM sizes JOIN counted USING (community) JOIN degrees USING (community)"""

BRIDGE_NODES = f"""{_COMMUNITY_CTES}
SELECT src AS node_id, home AS home_community, count(DISTINCT other) AS bridge_score,
       list(DISTINCT other ORDER BY other) AS connects_to
FROM ties WHERE home <> other GROUP BY src, home"""

COMMUNITY_SIMILARITY = f"""{_COMMUNITY_CTES},
    borders AS (
        SELECT home, list(DISTINCT other) AS others FROM ties
        WHERE home <> other AND home IN (SELECT community FROM sizes ORDER BY size DESC, community LIMIT 20)
        GROUP BY home)
SELECT a.home AS community_a, b.home AS community_b, len(list_intersect(a.others, b.others)) AS shared_count,
       shared_count / list_unique(a.others || b.others) AS jaccard
FROM borders a JOIN borders b ON a.home < b.home WHERE shared_count > 0"""
