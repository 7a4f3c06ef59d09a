"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL.

Every token k-gram is hashed, and the minimum hash of every `window` consecutive k-grams is kept with
its position. Two texts that share `k + window - 1` consecutive tokens are guaranteed to share a hash
from that passage, while only about 2 / (window + 1) of the hashes are stored. Fingerprints are
computed per row, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_triage.functions.sql import identifier
from asset_triage.llm.expressions import let, isolate_columns, text_or_empty, words
from asset_triage.llm.succession import with_next_row
from asset_triage.scaling.columns import evaluate_once

DEFAULT_K = 5
DEFAULT_WINDOW = 8

# Thai, Lao, Chinese and Japanese do not separate words with spaces, so each character is a token.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u2E80-\u9FFF"
# Other non-whitespace sequences are split into tokens of at most 32 characters.
TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,32}}+|[{_UNSPACED_SCRIPT_RANGES}]"


def winnow(
    docs: DataFrame,
    text: str = "text",
    output: str = "marks",
    k: int = DEFAULT_K,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Add the fingerprint column `output`: an array of (`hash`, `position`) structs, sorted by position.

    Positions are zero-based token offsets. Case and the amount of whitespace are ignored. Ties for a
    window's minimum hash go to the rightmost. A text shorter than `k` tokens counts as one k-gram,
    and one shorter than a window as one window, so only null and blank texts have empty fingerprints.
    Texts are never truncated, duplicate rows are preserved, and empty input gives empty output.
    An existing `output` column is replaced; other columns pass through.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1")
    isolated_df, restore_columns = isolate_columns(docs, text=text_or_empty(text))
    token_hashes = (
        f"transform({words('lower(text)', TOKEN_PATTERN)}, token -> xxhash64(token))"
    )
    selected_positions = f"array_distinct({_full_windows_sql(_window_argmin_sql(window), 'grams', window)})"
    fingerprint = f"transform({selected_positions}, position -> named_struct('hash', grams[position], 'position', position))"
    kgram_hashes = let(
        "tokens", token_hashes, _full_windows_sql(_rolling_hashes_sql(k), "tokens", k)
    )
    return restore_columns(
        evaluate_once(isolated_df, marks=let("grams", kgram_hashes, fingerprint)),
        **{output: "marks"},
    )


def winnow_with_next(
    docs: DataFrame, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Return `doc_id`, `text` and `marks` for each document and for the `next` one by descending `key`.

    Null text is treated as empty, and other columns are dropped. See `with_next_row` for null and duplicate keys.
    """
    return with_next_row(
        docs.selectExpr(
            f"{identifier(key)} AS doc_id", f"{text_or_empty(text)} AS text"
        ),
        "doc_id",
        winnow,
    )


def jaccard_similarity_sql(left: str, right: str) -> str:
    """Return SQL for the Jaccard similarity of two fingerprints' hash sets. Two blank texts score 1."""
    intersection_size, union_size = (
        f"size({set_op}({left}.hash, {right}.hash))"
        for set_op in ("array_intersect", "array_union")
    )
    return f"coalesce(try_divide({intersection_size}, {union_size}), 1D)"


def matching_positions_sql(left: str, right: str) -> str:
    """Return SQL for the sorted positions in `left` whose hash also occurs in `right`.

    The two fingerprints are sorted together to keep the cost near linear for long texts.
    """
    merged = f"""sort_array(concat(
        transform(array_distinct({right}.hash), hash -> named_struct('hash', hash, 'position', -1)), {left}))"""
    group_starts = "filter(transform(merged, (mark, at) -> at), at -> NOT merged[at].hash <=> get(merged, at - 1).hash)"
    group_positions = "transform(sequence(first, coalesce(get(firsts, n + 1), size(merged)) - 1), at -> merged[at].position)"
    matched_positions = f"flatten(transform(firsts, (first, n) -> if(merged[first].position < 0, {group_positions}, array())))"
    return f"sort_array(array_remove({let('merged', merged, let('firsts', group_starts, matched_positions))}, -1))"


def serialize_fingerprint_sql(fingerprint: str) -> str:
    """Return SQL that serializes a fingerprint as comma-separated `hash:position` pairs (hex and decimal)."""
    return f"array_join(transform({fingerprint}, mark -> concat(hex(mark.hash), ':', mark.position)), ',')"


def _rolling_hashes_sql(k: int) -> str:
    """Return SQL for the cyclic polynomial hash of the k-gram at each position, zero-padded past the end.

    Extending a hash by n tokens rotates it by n bits and XORs in their hash. Doubling the k-gram
    length at all positions at once takes O(log k) passes and needs no loop-carried state.
    """
    if k == 1:
        return "tokens"
    prefix_len, suffix_len, suffix_hashes = (
        (k // 2, k // 2, "shorter") if k % 2 == 0 else (k - 1, 1, "tokens")
    )
    rotated_hash = f"(shiftleft(hash, {suffix_len % 64}) | shiftrightunsigned(hash, {-suffix_len % 64}))"
    extended_hashes = f"transform(shorter, (hash, at) -> {rotated_hash} ^ coalesce(get({suffix_hashes}, at + {prefix_len}), 0L))"
    return let("shorter", _rolling_hashes_sql(prefix_len), extended_hashes)


def _window_argmin_sql(window: int) -> str:
    """Return SQL for the argmin of each sliding window of k-gram hashes, computed from two half windows."""
    if window == 1:
        return "transform(grams, (gram, at) -> at)"
    right_argmin = f"get(halves, at + {window // 2})"
    argmins = f"transform(halves, (best, at) -> if(grams[{right_argmin}] <= grams[best], {right_argmin}, best))"
    return let("halves", _window_argmin_sql(window - window // 2), argmins)


def _full_windows_sql(values: str, items: str, window_size: int) -> str:
    """Return SQL that trims `values` to the full windows over `items`, or to the first window if none is full."""
    return f"slice({values}, 1, greatest(size({items}) - {window_size - 1}, 1))"
