"""DuckDB reference SQL for the queries in `graphs`."""

from starcast.queries import inputs_sql as sql

_GRAPH_CTES = f"{sql.model_ctes(sql.CURRENT_TRAIN)}, edges AS MATERIALIZED (FROM ({sql.top_k_neighbors(10)}) WHERE s > 0)"

NEIGHBOR_COMPONENTS = f"""{_GRAPH_CTES},
links AS MATERIALIZED (SELECT a.u, a.v FROM edges a JOIN edges b ON a.u = b.v AND a.v = b.u),
labels AS (
    WITH RECURSIVE reached AS (
        SELECT user_id, user_id AS origin FROM users
        UNION SELECT v, origin FROM reached JOIN links ON u = user_id WHERE origin < v
    )
    SELECT user_id, min(origin) AS component_id FROM reached GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels"""

_INFLUENCE_STEPS = ", ".join(f"""step_{step + 1} AS MATERIALIZED (
        SELECT user_id, 0.15 + 0.85 * (coalesce(received, 0) + spread / (SELECT count(*) FROM users)) AS influence
        FROM users LEFT JOIN (
            SELECT v AS user_id, sum(influence * share) AS received
            FROM step_{step} JOIN shares ON u = user_id GROUP BY v
        ) USING (user_id),
        (SELECT coalesce(sum(influence), 0) AS spread FROM step_{step} ANTI JOIN shares ON u = user_id)
    )""" for step in range(20))

NEIGHBOR_INFLUENCE = f"""{_GRAPH_CTES},
shares AS MATERIALIZED (SELECT u, v, s / sum(s) OVER (PARTITION BY u) AS share FROM edges),
step_0 AS (SELECT user_id, 1.0::DOUBLE AS influence FROM users),
{_INFLUENCE_STEPS}
FROM step_20"""

DENSE_RATING_CORE = f"""
WITH RECURSIVE pairs AS (SELECT DISTINCT user_id, item_id FROM ({sql.VALID_TRAIN})),
passes AS (
    SELECT user_id, item_id, false AS settled FROM pairs
    UNION ALL
    SELECT user_id, item_id, settled FROM (
        SELECT *, bool_and(stays) OVER () AS settled FROM (
            SELECT user_id, item_id,
                   count(*) OVER (PARTITION BY user_id) >= 20 AND count(*) OVER (PARTITION BY item_id) >= 5 AS stays
            FROM passes WHERE NOT settled
        )
    ) WHERE stays
),
marked AS (FROM pairs LEFT JOIN (FROM passes WHERE settled) USING (user_id, item_id))
FROM (
    SELECT 'user' AS entity, user_id AS entity_id, count(*) AS pair_count, count(settled) AS core_count
    FROM marked GROUP BY user_id
    UNION ALL SELECT 'item', item_id, count(*), count(settled) FROM marked GROUP BY item_id
) WHERE core_count > 0"""

_WALK_STEPS = ", ".join(f"""step_{step + 1} AS MATERIALIZED (
        SELECT is_user, node, sum(mass) AS mass FROM (
            SELECT NOT is_user AS is_user, target AS node, 0.85 * mass / degree AS mass
            FROM step_{step} JOIN links USING (is_user, node)
            UNION ALL SELECT true, 944, 0.15
        ) GROUP BY ALL
    )""" for step in range(20))

RANDOM_WALK_RECOMMENDATIONS = f"""
WITH kept AS ({sql.with_personal_ratings(sql.CURRENT_TRAIN)}),
links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY is_user, node) AS degree FROM (
        SELECT true AS is_user, user_id AS node, item_id AS target FROM kept WHERE rating >= 4
        UNION ALL SELECT false, item_id, user_id FROM kept WHERE rating >= 4
    )
),
step_0 AS (SELECT true AS is_user, 944::BIGINT AS node, 1.0::DOUBLE AS mass),
{_WALK_STEPS}
SELECT row_number() OVER (ORDER BY round(mass, 12) DESC, node)::INT AS place, node AS item_id, round(mass, 12) AS score
FROM step_20 WHERE NOT is_user AND score > 0 AND node NOT IN (SELECT item_id FROM kept WHERE user_id = 944)
QUALIFY place <= 10"""
