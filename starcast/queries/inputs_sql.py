"""DuckDB SQL fragments shared by the `*_sql` modules.

Most are common table expressions (CTEs) over `kept`, the training ratings. They implement the
definitions by brute force, ranking every user against every other, and share no optimizations
with the Spark code they validate.
"""

VALID_TRAIN = "SELECT * FROM train_ratings WHERE rating BETWEEN 1 AND 5"
VALID_TEST = (
    "SELECT user_id, item_id, rating FROM test_ratings WHERE rating BETWEEN 1 AND 5"
)
TEST_PAIRS = "SELECT DISTINCT user_id, item_id FROM test_ratings"
K_SWEEP = "(SELECT unnest([10, 30, 50, 100, 200, 300, 400, 800, 943]) AS k)"


def latest_per_pair(
    source: str, order_by: str = "rated_at DESC NULLS LAST, rating DESC"
) -> str:
    """Build a query that deduplicates by user-item pair, keeping the first row according to `order_by`."""
    return f"SELECT * FROM ({source}) QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY {order_by}) = 1"


CURRENT_TRAIN = latest_per_pair(VALID_TRAIN)

RATE_EVENTS = """
SELECT DISTINCT * FROM rating_events
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND kind = 'rate' AND rating BETWEEN 1 AND 5"""

LATEST_EVENTS = latest_per_pair(
    """SELECT * FROM rating_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL
       AND (kind = 'retract' OR kind = 'rate' AND rating BETWEEN 1 AND 5)""",
    "rated_at DESC, event_id DESC",
)


def _field(separator: str, index: int) -> str:
    return rf"regexp_replace(string_split(line, {separator})[{index}], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _parse_integer(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS BIGINT) END"


def _parse_double(field: str) -> str:
    return rf"""CASE WHEN regexp_full_match({field}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST({field} AS DOUBLE)) THEN TRY_CAST({field} AS DOUBLE) END"""


def parsed_lines(file_format: str) -> str:
    """Build a query that parses all 'tsv' or 'csv' lines, returning null for unparseable fields."""
    separator = {"tsv": "chr(9)", "csv": "','"}[file_format]
    return f"""
    SELECT '{file_format}' AS file_format, line_id, dataset, {_parse_integer(_field(separator, 1))} AS user_id,
           {_parse_integer(_field(separator, 2))} AS item_id, {_parse_double(_field(separator, 3))} AS rating
    FROM {file_format}_rating_lines"""


def accepted_lines(file_format: str, condition: str = "true") -> str:
    """Build a query for the lines that match `condition` and whose user ID, item ID and rating all parse."""
    return f"""SELECT * FROM ({parsed_lines(file_format)})
               WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND {condition}"""


_SHEET = f"""
SELECT line_id, 944::BIGINT AS user_id, {_parse_integer(_field("','", 1))} AS item_id,
       nullif({_field("','", 2)}, '') AS title, {_parse_double(_field("','", 3))} AS rating
FROM personal_lines"""

SHEET_RATINGS = f"SELECT * EXCLUDE (title) FROM ({_SHEET}) WHERE item_id IS NOT NULL AND rating != 0"

TITLES = f"""
SELECT item_id, title FROM ({_SHEET}) WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_id DESC) = 1"""


def with_personal_ratings(source: str) -> str:
    """Build a query that upserts personal sheet ratings into `source`, which must be unique per user-item pair."""
    combined = f"SELECT NULL AS line_id, user_id, item_id, rating FROM ({source}) UNION ALL {SHEET_RATINGS}"
    return latest_per_pair(combined, "line_id DESC NULLS LAST")


def deviation(min_rating: float = 1) -> str:
    """Build an expression for the normalized deviation of `rating` from the user mean `m`."""
    return f"coalesce((rating - m) / nullif(CASE WHEN rating > m THEN 5 - m ELSE m - {min_rating} END, 0), 0)"


def prediction(item_dev: str) -> str:
    """Build an expression that applies a deviation to the user mean `m`, or uses the global mean if `m` is null."""
    return f"coalesce(m + coalesce({item_dev}, 0) * CASE WHEN {item_dev} > 0 THEN 5 - m ELSE m - 1 END, (FROM overall))"


def model_ctes(source: str) -> str:
    """Build the WITH clause that defines ratings, means, deviations and all pairwise user similarities."""
    return f"""
    WITH kept AS (SELECT user_id, item_id, rating FROM ({source})),
    overall AS (SELECT avg(rating) FROM kept),
    users AS (SELECT user_id, count(*) AS n, avg(rating) AS m FROM kept GROUP BY ALL),
    devs AS (SELECT *, {deviation()} AS d FROM kept JOIN users USING (user_id)),
    items AS (SELECT item_id, count(*) AS raters, avg(rating) AS item_avg, avg(d) AS item_dev FROM devs GROUP BY ALL),
    units AS (
        SELECT *, sqrt(sum(d * d) OVER (PARTITION BY user_id)) AS norm, coalesce(d / nullif(norm, 0), 0) AS w FROM devs
    ),
    shared AS (
        SELECT a.user_id AS u, b.user_id AS v, count(*) AS common, a.n + b.n - common AS either,
               round(sum(a.w * b.w), 9) + 0.0 AS cosine, common / either AS jaccard
        FROM units a JOIN units b ON a.item_id = b.item_id AND a.user_id != b.user_id
        GROUP BY u, v, a.n, b.n
    ),
    everyone AS (
        SELECT u, v, coalesce(common, 0) AS common, 1.0::DOUBLE AS uniform,
               coalesce(cosine, 0) AS cosine, coalesce(jaccard, 0) AS jaccard
        FROM (SELECT a.user_id AS u, b.user_id AS v FROM users a, users b WHERE u != v) LEFT JOIN shared USING (u, v)
    )"""


def top_k_neighbors(k: int, similarity: str = "cosine") -> str:
    """Build a query for the k nearest neighbors `v` of each user `u`, with similarity `s` and rank `place`."""
    return f"""
    SELECT u, v, common, {similarity} AS s, row_number() OVER (PARTITION BY u ORDER BY s DESC, v)::INT AS place
    FROM everyone QUALIFY place <= {k}"""


def weighted_by(similarity: str) -> str:
    """Build a query for the similarity `s` between each user `u` and every other user `v`."""
    return f"SELECT u, v, {similarity} AS s FROM everyone"


def baseline_predictions(source: str) -> str:
    """Build a query that adds user and item statistics and the global, user, item and baseline predictions."""
    return f"""
    SELECT *, (FROM overall) AS global_prediction, coalesce(m, (FROM overall)) AS user_prediction,
           coalesce(item_avg, (FROM overall)) AS item_prediction, {prediction("item_dev")} AS prediction
    FROM ({source}) LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)"""


def weighted_predictions(source: str, weights: str) -> str:
    """Build a query that adds similarity-weighted `item_dev` and `prediction` using the raters in `weights`."""
    return f"""
    WITH asked AS ({source}),
    shifts AS (
        SELECT p.user_id, p.item_id, sum(s * d) / nullif(sum(abs(s)), 0) AS shift
        FROM (SELECT DISTINCT user_id, item_id FROM asked) p
        JOIN devs ON devs.item_id = p.item_id
        JOIN ({weights}) ON u = p.user_id AND v = devs.user_id
        GROUP BY ALL
    )
    SELECT asked.*, coalesce(shift, 0) AS item_dev, {prediction("shift")} AS prediction
    FROM asked LEFT JOIN shifts USING (user_id, item_id) LEFT JOIN users USING (user_id)"""


def k_sweep_predictions(
    source: str, k_values: str = K_SWEEP, similarity: str = "cosine"
) -> str:
    """Build a query that cross joins `source` with each neighborhood size k and adds `covered` and `prediction`."""
    return f"""
    WITH asked AS ({source}),
    terms AS MATERIALIZED (
        SELECT p.user_id, p.item_id, place, s, d
        FROM (SELECT DISTINCT user_id, item_id FROM asked) p
        JOIN devs ON devs.item_id = p.item_id
        JOIN ({top_k_neighbors(943, similarity)}) ON u = p.user_id AND v = devs.user_id
    ),
    shifts AS (
        SELECT user_id, item_id, k, sum(s * d) FILTER (place <= k) / nullif(sum(abs(s)) FILTER (place <= k), 0) AS shift
        FROM terms, {k_values} GROUP BY user_id, item_id, k
    )
    SELECT sized.*, shift IS NOT NULL AS covered, {prediction("shift")} AS prediction
    FROM (FROM asked, {k_values}) sized LEFT JOIN shifts USING (user_id, item_id, k) LEFT JOIN users USING (user_id)"""


def unrated_scores(users: str = "SELECT user_id FROM users") -> str:
    """Build a query that scores each user's unrated items using their 300 nearest neighbors."""
    return f"""
    WITH shifts AS (
        SELECT u AS user_id, item_id, sum(s * d) / sum(abs(s)) AS shift, count(*) AS neighbor_count
        FROM ({top_k_neighbors(300)}) JOIN devs ON v = devs.user_id WHERE s != 0 AND u IN ({users}) GROUP BY u, item_id
    )
    SELECT user_id, item_id, shift, coalesce(neighbor_count, 0) AS neighbor_count, {prediction("shift")} AS prediction
    FROM (FROM ({users}), items) ANTI JOIN kept USING (user_id, item_id)
    LEFT JOIN shifts USING (user_id, item_id) LEFT JOIN users USING (user_id)"""


def top_n_per_user(scores: str, top_n: int | str) -> str:
    """Build a query for each user's top N items by rounded prediction, breaking ties by item ID."""
    return f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, item_id)::INT AS place,
           item_id, round(prediction, 9) AS score
    FROM ({scores}) QUALIFY place <= {top_n}"""
