"""DuckDB SQL reference implementations of the manifest, the benchmark contamination scan and the vector codes.

The queries use no pivot, automaton or ball tree. They favour obvious correctness over performance,
and the tests compare the output of the Spark jobs against them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_NON_WORD_CHARS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def _leaf_digest_sql(text_col: str) -> str:
    fields = [
        f"{field}::VARCHAR"
        for field in ("doc_id", "source", "lang", "n_chars", text_col)
    ]
    return (
        "sha256("
        + " || ".join(
            f"coalesce(strlen({field}) || ':' || {field}, '-')" for field in fields
        )
        + ")"
    )


def _merkle_tree_ctes(prefix: str, leaves_table: str) -> str:
    """Build CTEs for the Merkle tree nodes and each leaf's proof path, where `*` marks the node being verified."""
    return f"""{prefix}_nodes(tree, level, place, digest, width) AS (
    SELECT tree, 0, place, digest, count(*) OVER (PARTITION BY tree) FROM {leaves_table}
    UNION ALL
    SELECT tree, level + 1, place // 3, sha256(string_agg(digest, '' ORDER BY place)), (width + 2) // 3
    FROM {prefix}_nodes WHERE width > 1 GROUP BY tree, level, place // 3, width),
{prefix}_runs AS (
    SELECT tree, level, own.place,
        string_agg(if(other.place = own.place, '*', other.digest), '' ORDER BY other.place) AS run
    FROM {prefix}_nodes own JOIN (SELECT *, place // 3 AS parent FROM {prefix}_nodes) other USING (tree, level)
    WHERE own.width > 1 AND other.parent = own.place // 3 GROUP BY ALL),
{prefix}_paths AS (
    SELECT tree, leaf.place, list(run ORDER BY level) AS runs
    FROM {leaves_table} leaf JOIN {prefix}_runs step USING (tree)
    WHERE step.place = leaf.place // (3 ** level)::BIGINT GROUP BY ALL)"""


def _nearest_centroid_cte(iteration: int) -> str:
    return f"""nearest_{iteration} AS MATERIALIZED (
    SELECT n, part, entry, sum((value - centre) * (value - centre)) AS error
    FROM components JOIN codebooks_{iteration} USING (part, place) GROUP BY n, part, entry
    QUALIFY row_number() OVER (PARTITION BY n, part ORDER BY error, entry) = 1)"""


def _centroid_update_ctes(iteration: int) -> str:
    return f"""{_nearest_centroid_cte(iteration)},
codebooks_{iteration + 1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(total // members - (total % members < 0)::INT, centre)::BIGINT AS centre
    FROM codebooks_{iteration} LEFT JOIN (
        SELECT part, entry, place, sum(value) AS total, count(*) AS members
        FROM components JOIN nearest_{iteration} USING (n, part) GROUP BY ALL) USING (part, entry, place))"""


# Expected output of `verify_copies` for a `copies` table: the documents, each with the `received_text` of its copy.
VERIFIED_COPIES_SQL = f"""WITH RECURSIVE
hashed AS (
    SELECT doc_id, dense_rank() OVER (ORDER BY source NULLS FIRST) - 1 AS tree,
        {_leaf_digest_sql("text")} AS digest, {_leaf_digest_sql("received_text")} AS received
    FROM copies),
leaves AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY tree ORDER BY doc_id NULLS FIRST, digest) - 1 AS place FROM hashed),
{_merkle_tree_ctes("lower", "leaves")},
subroots AS (SELECT 0 AS tree, node.tree AS place, digest FROM lower_nodes node WHERE width = 1),
{_merkle_tree_ctes("upper", "subroots")},
proofs AS (
    SELECT doc_id, leaves.digest AS leaf, subroots.digest AS subroot, received,
        (SELECT digest FROM upper_nodes WHERE width = 1) AS root,
        coalesce(lower_paths.runs, []) || coalesce(upper_paths.runs, []) AS runs
    FROM leaves LEFT JOIN lower_paths USING (tree, place)
    JOIN subroots ON subroots.place = leaves.tree
    LEFT JOIN upper_paths ON upper_paths.place = leaves.tree)
SELECT doc_id, leaf, subroot, root, sha256(replace(coalesce(array_to_string(runs, ''), ''), '*', '')) AS proof_sha256,
    list_reduce([received] || runs, lambda node, run: sha256(replace(run, '*', node))) AS folded_root,
    folded_root = root AS verified
FROM proofs"""

# Expected output of `benchmark_leaks`: matches every n-gram of every benchmark item at every word position.
BENCHMARK_LEAKS_SQL = f"""WITH
items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^{_NON_WORD_CHARS}]+') AS words
    FROM benchmark),
windows AS (
    SELECT DISTINCT item, least(len(words), 10) AS width,
        unnest(list_transform(range(greatest(len(words) - 9, 1)), lambda i: words[i + 1 : i + 10])) AS phrase
    FROM items WHERE len(words) > 0),
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[{_NON_WORD_CHARS}]*[^{_NON_WORD_CHARS}]+') AS pieces
    FROM documents),
words AS MATERIALIZED (
    SELECT n, place, regexp_extract(piece, '[^{_NON_WORD_CHARS}]+') AS word,
        sum(length(piece)) OVER (PARTITION BY n ORDER BY place) AS ends_at
    FROM (SELECT n, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM docs)),
phrases AS (
    SELECT n, place, width, ahead[:width] AS phrase
    FROM (SELECT DISTINCT width FROM windows), (
        SELECT *, list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM words)),
occurrences AS MATERIALIZED (SELECT n, place, width, item FROM phrases JOIN windows USING (width, phrase)),
hits AS (
    SELECT *, place - row_number() OVER (PARTITION BY n ORDER BY place) AS stretch
    FROM words SEMI JOIN (SELECT n, unnest(range(place, place + width)) AS place FROM occurrences) USING (n, place)),
stretches AS (
    SELECT n, count(*) AS n_hit, min(ends_at - length(word)) AS starts_at, max(ends_at) AS ends_at
    FROM hits GROUP BY n, stretch),
covered AS (
    SELECT n, sum(n_hit)::BIGINT AS n_hit, string_agg(starts_at || ':' || ends_at, ',' ORDER BY starts_at) AS spans
    FROM stretches GROUP BY n),
leaked AS (
    SELECT n, count(DISTINCT item) AS n_items, string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM occurrences GROUP BY n)
SELECT doc_id, len(pieces) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated, coalesce(spans, '') AS spans
FROM docs LEFT JOIN covered USING (n) LEFT JOIN leaked USING (n)"""

# Expected output of `embedding_codes`: six k-means iterations that compare every subvector with every centroid.
EMBEDDING_CODES_SQL = f"""WITH
kept AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY vec_id NULLS LAST, embedding) - 1 AS n,
        (max(len(embedding)) OVER () + 7) // 8 AS width
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
components AS MATERIALIZED (
    SELECT n, i // width AS part, i % width AS place,
        coalesce(floor(4096 * embedding[i + 1]::DOUBLE), 0)::BIGINT AS value
    FROM (SELECT *, unnest(range(8 * width)) AS i FROM kept)),
codebooks_0 AS (SELECT part, n AS entry, place, value AS centre FROM components WHERE n < 16),
{", ".join(map(_centroid_update_ctes, range(6)))},
{_nearest_centroid_cte(6)},
codes AS (
    SELECT n, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(error)::BIGINT AS error
    FROM nearest_6 GROUP BY n)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM codebooks_6) AS codebooks_sha256
FROM kept JOIN codes USING (n)"""
