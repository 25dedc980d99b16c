"""DuckDB SQL for link suggestions, scored over all two-hop node pairs."""

from hopline.queries.graph_sql import SOCIAL_GRAPH_CTES

LINK_SUGGESTIONS = f"""{SOCIAL_GRAPH_CTES},
    scored AS (
        SELECT a.dst AS src, b.dst, count(*) AS common_neighbors, sum(1 / ln(degree)) AS adamic_adar
        FROM arcs a JOIN arcs b ON a.src = b.src AND a.dst <> b.dst JOIN nodes ON id = a.src GROUP BY a.dst, b.dst)
SELECT src AS id, dst AS suggested_id,
       row_number() OVER (PARTITION BY src ORDER BY round(adamic_adar, 9) DESC, dst)::INT AS rank_no,
       common_neighbors, adamic_adar
FROM scored ANTI JOIN arcs USING (src, dst) QUALIFY rank_no <= 10"""
