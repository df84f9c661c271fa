"""DuckDB reference SQL for the queries in `neighbors`."""

from starcast.queries import inputs_sql as sql

_MODEL_CTES = sql.model_ctes(sql.CURRENT_TRAIN)

COSINE_SIMILARITIES = f"""{_MODEL_CTES}
SELECT u AS user_id, v AS other_user_id, common AS common_items, cosine AS similarity
FROM shared WHERE u < v AND cosine != 0"""

JACCARD_SIMILARITIES = f"""{_MODEL_CTES}
SELECT u AS user_id, v AS other_user_id, common AS common_items, either AS union_items, jaccard AS similarity
FROM shared WHERE u < v"""

PAIR_SIMILARITIES = f"""{_MODEL_CTES}
SELECT r.*, (a.n IS NOT NULL AND b.n IS NOT NULL)::DOUBLE AS uniform_sim,
       coalesce(cosine, 0) AS cosine_sim, coalesce(jaccard, 0) AS jaccard_sim
FROM similarity_requests r
LEFT JOIN users a ON a.user_id = r.user_id
LEFT JOIN users b ON b.user_id = r.other_user_id
LEFT JOIN shared ON u = r.user_id AND v = r.other_user_id"""

TOP_K_NEIGHBORS = f"""{_MODEL_CTES}
SELECT u AS user_id, place, v AS neighbor_id, s AS similarity FROM ({sql.top_k_neighbors(10)})"""

JACCARD_TOP_K_NEIGHBORS = f"""{_MODEL_CTES}
SELECT u AS user_id, place, v AS neighbor_id, s AS similarity, common AS common_items
FROM ({sql.top_k_neighbors(10, "jaccard")})"""

KNN_PAIR_SIMILARITIES = f"""{_MODEL_CTES}, nearest AS ({sql.top_k_neighbors(10)})
SELECT r.*, coalesce(a.s, 0) AS forward_sim, coalesce(b.s, 0) AS backward_sim
FROM similarity_requests r
LEFT JOIN nearest a ON a.u = user_id AND a.v = other_user_id
LEFT JOIN nearest b ON b.v = user_id AND b.u = other_user_id"""

BUILD_NEIGHBOR_INDEX = f"""{_MODEL_CTES}
SELECT u AS user_id, v AS neighbor_id, place, s AS similarity FROM ({sql.top_k_neighbors(300)}) WHERE s != 0"""
