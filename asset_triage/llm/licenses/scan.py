"""Detect license notices with an exact containment join in pure Spark SQL.

For each template, a block of roughly the same length slides over the text word by word, ignoring line
breaks. A block matches if it contains a given fraction of the template's distinct words. The join
follows PPJoin (Xiao, Wang, Lin and Yu, 2008): with both sides sorted by ascending corpus frequency,
a matching pair must share a word in their prefixes. Candidate blocks are therefore generated only
around each template's rarest words.

Only the templates are broadcast. Texts and blocks are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_triage.functions.sql import identifier, string
from asset_triage.llm.expressions import (
    PLAIN_WORD_PATTERN,
    ascii_lower,
    indices,
    let,
    isolate_columns,
    string_literals,
    text_or_empty,
    words,
)
from asset_triage.llm.licenses.templates import PHRASES, TEMPLATES, Notice
from asset_triage.scaling.checkpoints import checkpoint
from asset_triage.scaling.columns import evaluate_once, summarize

# Vocabulary hits are joined in chunks of this size to keep row size bounded for long texts.
_CHUNK_SIZE = 256


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    phrases: Sequence[Notice] = PHRASES,
    templates: Sequence[Notice] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan each row's full text for license notices, add the result columns and drop the text column.

    - `n_words`: the total word count.
    - `places`: the zero-based start position (`word`) and `label` of each phrase occurrence, sorted.
    - `matches`: each pair of block (zero-based start `word`) and `template` (index) whose `containment`
      meets `threshold`, with the template's `label`, sorted. A block starts at one of the template's
      words, and its length is the template length divided by `threshold`, rounded down.
    - `labels`: the sorted, distinct labels from both lists.
    - `score`: the highest containment, 1 if a phrase matched, or 0 if nothing matched.

    Null and empty texts have no words. Rows need no ID, duplicates are preserved, and empty input gives
    empty output. New columns replace existing ones of the same name.
    """
    if not (
        phrases and templates and all(notice.words for notice in (*phrases, *templates))
    ):
        raise ValueError(
            "A scan needs phrases and templates, each of at least one word"
        )
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")

    work_df, restore_columns = isolate_columns(docs, text=text_or_empty(text))
    findings = evaluate_once(
        evaluate_once(work_df, words=words(ascii_lower("text"), PLAIN_WORD_PATTERN)),
        n_words="bigint(size(words))",
        places=_places(phrases),
        hits=_encode_vocabulary_hits(_vocabulary(templates)),
    )
    scanned = restore_columns(
        findings,
        **{text: "struct(n_words, places, hits, monotonically_increasing_id() AS row)"},
    )
    work_df, restore_columns = isolate_columns(
        checkpoint(scanned), scan=identifier(text)
    )

    matches = _containment_join(
        work_df.select("scan.row", "scan.hits"), templates, threshold
    )
    matches_by_row = summarize(
        matches,
        ["row"],
        found="sort_array(collect_set(struct(word, template, label, containment)))",
    )
    joined = work_df.select("*", "scan.*").join(matches_by_row, "row", "left")
    return restore_columns(
        joined.selectExpr("*", "coalesce(found, array()) AS matches"),
        "n_words",
        "places",
        "matches",
        labels="sort_array(array_union(places.label, matches.label))",
        score="if(size(places) > 0, 1D, coalesce(array_max(matches.containment), 0D))",
    ).drop(text)


def _places(phrases: Sequence[Notice]) -> str:
    def build_occurrences_sql(phrase: Notice) -> str:
        is_match = " AND ".join(
            f"get(words, at + {i}) = {string(word)}"
            for i, word in enumerate(phrase.words)
        )
        occurrence = (
            f"named_struct('word', bigint(at), 'label', {string(phrase.label)})"
        )
        return f"transform(filter(openings, at -> {is_match}), at -> {occurrence})"

    first_words = string_literals(sorted({phrase.words[0] for phrase in phrases}))
    candidate_starts = (
        f"filter({indices('size(words)')}, at -> words[at] IN ({first_words}))"
    )
    return let(
        "openings",
        candidate_starts,
        f"sort_array(concat({', '.join(map(build_occurrences_sql, phrases))}))",
    )


def _encode_vocabulary_hits(vocabulary: Sequence[str]) -> str:
    """Return SQL that encodes each template word in a text as `position * len(vocabulary) + vocabulary index`.

    Out-of-vocabulary words cannot contribute to an overlap, so they are dropped.
    """
    hit = f"at * {len(vocabulary)}L + find_in_set(word, {string(','.join(vocabulary))}) - 1"
    return f"array_remove(transform(words, (word, at) -> if(word IN ({string_literals(vocabulary)}), {hit}, -1L)), -1L)"


def _containment_join(
    hits_df: DataFrame, templates: Sequence[Notice], threshold: float
) -> DataFrame:
    """Return all (block, template) pairs that meet the containment threshold, possibly with duplicates."""
    vocabulary = _vocabulary(templates)
    vocab_size = len(vocabulary)
    # Safe to collect: at most one row per vocabulary word.
    counts = (
        hits_df.select(F.explode("hits").alias("hit"))
        .groupBy(F.col("hit") % vocab_size)
        .count()
        .collect()
    )
    frequency = {vocabulary[token]: count for token, count in counts}
    ranked_words = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))
    rank_by_word = {word: rank for rank, word in enumerate(ranked_words)}

    index_rows, prefix_tokens = [], set()
    for template_idx, template in enumerate(templates):
        ranks = sorted({rank_by_word[word] for word in template.words})
        min_overlap = _min_overlap(template, threshold)
        template_values = f"{template_idx}, {string(template.label)}, {min_overlap}, {_block_length(template, threshold)}, {_array_literal(ranks)}"
        # Prefix filter: a block with none of these words cannot reach the minimum overlap.
        for position, rank in enumerate(ranks[: len(ranks) - min_overlap + 1]):
            index_rows.append(
                f"({vocabulary.index(ranked_words[rank])}L, {rank}, {position}, {template_values})"
            )
            prefix_tokens.add(vocabulary.index(ranked_words[rank]))
    columns = (
        "token, rank, template_place, template, label, needed, length, template_ranks"
    )
    prefix_index = hits_df.sparkSession.sql(
        f"SELECT * FROM VALUES {', '.join(index_rows)} AS prefixes({columns})"
    )

    max_block_length = max(_block_length(template, threshold) for template in templates)
    probes = _split_into_chunks(hits_df, max_block_length).selectExpr(
        "*",
        f"explode(filter(hits, hit -> hit % {vocab_size} IN ({', '.join(map(str, sorted(prefix_tokens)))}))) AS probe",
    )
    prefix_matches = probes.join(
        F.broadcast(prefix_index), F.col("probe") % vocab_size == F.col("token")
    )
    blocks = _candidate_blocks(
        prefix_matches,
        _array_literal(rank_by_word[word] for word in vocabulary),
        vocab_size,
    )
    length_filter = "size(ranks) >= needed"
    # Positional filter: from the first common word on, the overlap is bounded by the shorter remaining suffix.
    max_overlap = "least(size(ranks) - array_position(ranks, rank) + 1, size(template_ranks) - template_place)"
    candidates = blocks.filter(f"{length_filter} AND {max_overlap} >= needed")
    scored = evaluate_once(
        candidates, overlap="size(array_intersect(ranks, template_ranks))"
    )
    return scored.filter("overlap >= needed").selectExpr(
        "row",
        "word",
        "template",
        "label",
        "overlap / size(template_ranks) AS containment",
    )


def _split_into_chunks(hits_df: DataFrame, max_block_length: int) -> DataFrame:
    """Split `hits` into overlapping chunks, each long enough to hold a block starting at its `last_own` hit."""
    last_idx = (
        f"least((n + 1) * {_CHUNK_SIZE} + {max_block_length - 1}, size(hits)) - 1"
    )
    chunk = f"if(size(hits) <= {_CHUNK_SIZE}, hits, transform(sequence(n * {_CHUNK_SIZE}, {last_idx}), at -> hits[at]))"
    chunks = f"transform({indices(f'ceil(size(hits) / {_CHUNK_SIZE})')}, n -> {chunk})"
    last_own = f"element_at(hits, least(size(hits), {_CHUNK_SIZE})) AS last_own"
    return hits_df.selectExpr("row", f"explode({chunks}) AS hits").selectExpr(
        "*", last_own
    )


def _candidate_blocks(
    prefix_matches: DataFrame, ranks: str, vocab_size: int
) -> DataFrame:
    """Return the start `word` and sorted distinct `ranks` of each block of `length` words containing the `probe`."""
    hits_in_range = f"filter(hits, hit -> abs(hit DIV {vocab_size} - probe DIV {vocab_size}) < length)"
    nearby_hits = f"transform({hits_in_range}, hit -> struct(hit DIV {vocab_size} AS at, {ranks}[int(hit % {vocab_size})] AS rank))"
    is_valid_start = f"hit.at <= least(probe, last_own) DIV {vocab_size} AND array_contains(template_ranks, hit.rank)"
    block_starts = f"filter(near, hit -> {is_valid_start}).at"
    block_ranks = (
        "filter(near, hit -> hit.at >= first AND hit.at < first + length).rank"
    )
    blocks = f"transform({block_starts}, first -> struct(first AS word, sort_array(array_distinct({block_ranks})) AS ranks))"
    return (
        evaluate_once(prefix_matches, near=nearby_hits)
        .filter("size(near) >= needed")
        .selectExpr("* EXCEPT (hits, near)", f"inline({blocks})")
    )


def _vocabulary(templates: Sequence[Notice]) -> list[str]:
    """Return the distinct template words, shortest first because short words are looked up most often."""
    return sorted(
        {word for template in templates for word in template.words},
        key=lambda word: (len(word), word),
    )


def _min_overlap(template: Notice, threshold: float) -> int:
    """Return the minimum overlap that meets the threshold, avoiding floating-point rounding errors."""
    return math.ceil(Fraction(str(threshold)) * len(set(template.words)))


def _block_length(template: Notice, threshold: float) -> int:
    """Return the block length in words, allowing the same fraction of inserted words as missing words."""
    return math.floor(len(template.words) / Fraction(str(threshold)))


def _array_literal(values: Iterable[int]) -> str:
    return f"array({', '.join(map(str, values))})"
