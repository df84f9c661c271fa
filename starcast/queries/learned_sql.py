"""DuckDB reference SQL for the only query in `learned` that does not depend on an optimizer."""

from starcast.queries import inputs_sql as sql

_BIAS_STEPS = ", ".join(f"""items_{step + 1} AS MATERIALIZED (
        SELECT item_id, count(*) AS n, sum(excess - bias) / (count(*) + 10) AS bias
        FROM centered JOIN users_{step} USING (user_id) GROUP BY item_id
    ),
    users_{step + 1} AS MATERIALIZED (
        SELECT user_id, count(*) AS n, sum(excess - bias) / (count(*) + 15) AS bias
        FROM centered JOIN items_{step + 1} USING (item_id) GROUP BY user_id
    )""" for step in range(10))

FIT_RATING_BIASES = f"""
WITH centered AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS excess FROM ({sql.VALID_TRAIN})),
users_0 AS (SELECT DISTINCT user_id, 0.0::DOUBLE AS bias FROM centered),
{_BIAS_STEPS}
SELECT 'user' AS entity, user_id AS entity_id, n AS rating_count, round(bias, 9) AS bias FROM users_10
UNION ALL SELECT 'item', item_id, n, round(bias, 9) FROM items_10"""
