"""The exact results of ``collaborative`` in plain DuckDB SQL."""

from shelfrank.queries.holdouts_sql import IDENTIFIED_EVENTS, TRAIN_ROWS
from shelfrank.queries.ingestion_sql import VALID_SCORES

SCORED_EVENTS = f"""
SELECT *, if(label = 1, 5, 0) + if(add2cart <> 0, 4, 0) + if(coupon_used <> 0, 3, 0)
          + if(collect_num > 0, 2, 0) + if(like_num > 0, 1, 0) AS score
FROM ({IDENTIFIED_EVENTS})
"""

IMPLICIT_RATINGS = f"""
SELECT user_id, item_id, sum(score)::BIGINT AS implicit FROM ({SCORED_EVENTS}) GROUP BY ALL HAVING sum(score) > 0
"""

ITEM_TOTALS = f"SELECT item_id, sum(score)::BIGINT AS total FROM ({SCORED_EVENTS}) GROUP BY ALL HAVING sum(score) > 0"

PURCHASED_PAIRS = (
    f"SELECT DISTINCT user_id, item_id FROM ({IDENTIFIED_EVENTS}) WHERE label = 1"
)

_CATEGORIZED = "SELECT * FROM interactions WHERE trim(category, ' ') <> '' AND trim(item_id, ' ') <> ''"

CATEGORY_TOP_ITEM = f"""
SELECT category, item_id, count(*) AS row_count
FROM ({_CATEGORIZED})
GROUP BY category, item_id
QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, min(row_no)) = 1
"""

PROXY_BASKETS = f"""
WITH visited AS (SELECT DISTINCT user_id, item_id FROM ({IDENTIFIED_EVENTS})),
proxies AS (SELECT user_id, top.item_id FROM ({IDENTIFIED_EVENTS}) JOIN ({CATEGORY_TOP_ITEM}) top USING (category))
SELECT *, false AS is_proxy FROM visited
UNION ALL
SELECT *, true FROM (SELECT * FROM proxies EXCEPT SELECT * FROM visited)
"""


def _pair_counts(members: str, owner: str, size: int, count: str) -> str:
    return f"""
    WITH basket AS (
        SELECT * FROM (SELECT DISTINCT {owner}, item_id FROM ({members}))
        QUALIFY row_number() OVER (PARTITION BY {owner} ORDER BY item_id) <= {size}
    )
    SELECT a.item_id AS item_i, b.item_id AS item_j, count(*) AS {count}
    FROM basket a JOIN basket b ON a.{owner} = b.{owner} AND a.item_id < b.item_id
    GROUP BY ALL
    """


SCORE_BASKETS = (
    f"SELECT DISTINCT user_id, item_id FROM ({VALID_SCORES}) WHERE score > 0"
)

USER_COOCCURRENCE = _pair_counts(PROXY_BASKETS, "user_id", 200, "users")
SCORE_COOCCURRENCE = _pair_counts(SCORE_BASKETS, "user_id", 200, "users")
CATEGORY_COOCCURRENCE = _pair_counts(_CATEGORIZED, "category", 120, "categories")


def _similarity(pair_counts: str) -> str:
    return f"""
    WITH totals AS (SELECT item_id, total::DOUBLE AS total FROM ({ITEM_TOTALS}))
    SELECT item_i, item_j, users, users / sqrt(coalesce(i.total, 1e-9) * coalesce(j.total, 1e-9)) AS sim
    FROM ({pair_counts})
    LEFT JOIN totals i ON i.item_id = item_i
    LEFT JOIN totals j ON j.item_id = item_j
    """


ITEM_SIMILARITY = _similarity(USER_COOCCURRENCE)

_UNCUT_SIMILARITY = _similarity(_pair_counts(PROXY_BASKETS, "user_id", 2**62, "users"))


def _top_neighbors(edges: str) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id)::INTEGER AS rank
    FROM ({edges})
    QUALIFY rank <= 40
    """


ITEM_NEIGHBORS = _top_neighbors(
    f"SELECT item_i AS item_id, item_j AS neighbor_id, sim FROM ({ITEM_SIMILARITY})"
)


def _top_neighbors_symmetric(similarity: str) -> str:
    return _top_neighbors(f"""
    SELECT unnest([item_i, item_j]) AS item_id, unnest([item_j, item_i]) AS neighbor_id, sim FROM ({similarity})
    """)


ITEM_NEIGHBORS_SYMMETRIC = _top_neighbors_symmetric(ITEM_SIMILARITY)


def _ranked_candidates(neighbors: str) -> str:
    return f"""
    WITH held AS ({IMPLICIT_RATINGS}),
    reached AS (
        SELECT user_id, neighbor_id AS item_id, max(sim) AS cf_score
        FROM held JOIN ({neighbors}) USING (item_id)
        GROUP BY user_id, neighbor_id
    )
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cf_score DESC, item_id)::INTEGER AS rank
    FROM reached ANTI JOIN held USING (user_id, item_id)
    """


_RANKED_CANDIDATES = _ranked_candidates(ITEM_NEIGHBORS)

ITEM_CF_CANDIDATES = f"SELECT * FROM ({_RANKED_CANDIDATES}) WHERE rank <= 10"

ITEM_CF_RESUME = ITEM_CF_CANDIDATES

# This pairs every basket in full. The query is sure to equal it while at most two baskets are long.
SYMMETRIC_CF_CANDIDATES = f"""
SELECT * FROM ({_ranked_candidates(_top_neighbors_symmetric(_UNCUT_SIMILARITY))}) WHERE rank <= 10
"""

TRAIN_ONLY_CF_CANDIDATES = f"""
WITH past AS MATERIALIZED ({TRAIN_ROWS})
SELECT * FROM (WITH interactions AS (SELECT * FROM past) SELECT * FROM ({_RANKED_CANDIDATES})) WHERE rank <= 50
"""

MOST_VISITED_CATEGORIES = f"""
SELECT user_id, category AS dom_category, count(*) AS row_count
FROM ({IDENTIFIED_EVENTS})
GROUP BY user_id, category
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category NULLS FIRST) = 1
"""

PUBLISH_RECOMMENDATIONS = f"""
WITH found AS ({ITEM_CF_CANDIDATES}),
charts AS (SELECT category AS dom_category, item_id, count(*) AS visits FROM ({IDENTIFIED_EVENTS}) GROUP BY ALL),
offers AS (
    SELECT user_id, item_id, 'cf' AS source, rank AS place FROM found
    UNION ALL
    SELECT user_id, item_id, 'popular', -visits
    FROM ({MOST_VISITED_CATEGORIES})
    JOIN charts USING (dom_category)
    ANTI JOIN found USING (user_id, item_id)
    ANTI JOIN ({IMPLICIT_RATINGS}) USING (user_id, item_id)
    WHERE trim(dom_category, ' ') <> ''
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY source, place, item_id)::INTEGER AS rank,
       item_id, source
FROM offers
QUALIFY rank <= 10
"""

ITEM_FAMILIES = f"""
WITH RECURSIVE near AS MATERIALIZED (SELECT * FROM ({ITEM_NEIGHBORS_SYMMETRIC}) WHERE rank <= 5),
links AS MATERIALIZED (
    SELECT a.item_id, a.neighbor_id FROM near a JOIN near b ON a.item_id = b.neighbor_id AND a.neighbor_id = b.item_id
),
reach (origin, item_id) AS (
    SELECT DISTINCT item_id, item_id FROM near
    UNION
    SELECT origin, neighbor_id FROM reach JOIN links USING (item_id)
)
SELECT origin AS item_id, min(reach.item_id) AS family_id, count(*) AS family_size FROM reach GROUP BY origin
"""

ITEM_GRAPH_RANK = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT item_id, neighbor_id, count(*) OVER (PARTITION BY item_id) AS degree FROM ({ITEM_NEIGHBORS_SYMMETRIC})
),
items AS MATERIALIZED (SELECT item_id, count(*) OVER ()::DOUBLE AS n FROM (SELECT DISTINCT item_id FROM edges)),
flows AS MATERIALIZED (
    SELECT item_id, neighbor_id, 1 / degree AS share, n FROM edges JOIN items USING (item_id)
    UNION ALL
    SELECT item_id, item_id, 0, n FROM items
),
scores (iteration, item_id, score) AS (
    SELECT 0, item_id, 1 / n FROM items
    UNION ALL
    SELECT iteration + 1, neighbor_id, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN flows USING (item_id)
    WHERE iteration < 20
    GROUP BY iteration, neighbor_id, n
)
SELECT item_id, (SELECT count(*) FROM edges WHERE neighbor_id = scores.item_id) AS listed_by, score
FROM scores
WHERE iteration = 20
"""
