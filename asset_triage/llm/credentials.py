"""Secret detection and redaction that links related credential parts, in pure Spark SQL.

Some secrets can be identified by their format. Other strings, such as a username, a host or a
three-letter password, are only sensitive in combination. Each candidate is assigned a role and a scope
(its paragraph or configuration section). An interval join then pairs secrets with nearby identifiers
and endpoints in the same scope. Weak candidates are reported only if they are paired.

Texts with no candidate secret or access key are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_triage.functions.sql import identifier, string
from asset_triage.llm.expressions import extract_spans, isolate_columns, text_or_empty
from asset_triage.scaling.checkpoints import checkpoint
from asset_triage.scaling.columns import summarize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
DEFAULT_MAX_LINK_DISTANCE = 256


@dataclass(frozen=True)
class PartKind:
    """A detection rule for one kind of credential part.

    Attributes:
        pattern: A Java regex with a single group that captures the part and ends where the match ends.
        cue: A cheap SQL prefilter on `text`. Must be true whenever `pattern` matches.
        least_chars: Minimum length of the captured part. Shorter ones are ignored.
        weak: Whether the part is reported only when linked to a complementary part.
        whole_match: Whether the span covers the full match (e.g. a key and its value) instead of just the part.
    """

    name: str
    role: str
    pattern: str
    cue: str = "contains(text, ':') OR contains(text, '=')"
    least_chars: int = 1
    weak: bool = False
    whole_match: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;&]+)"""
# Finds 20 consecutive base64 characters by skipping past the last non-base64 character in each 20-character window.
_HAS_LONG_TOKEN = "text RLIKE " + string(r"(?s)\A(?:.{0,19}[^\p{Alnum}+/])*+.{20}")
_URL_PART = r"[^\s:/@]"

KINDS = (
    PartKind(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        least_chars=6,
    ),
    PartKind("access", IDENTIFIER, "(AKIA[A-Z0-9]+)", _HAS_LONG_TOKEN, least_chars=20),
    PartKind("hex", SECRET, "([0-9a-f]{24,})", _HAS_LONG_TOKEN),
    PartKind(
        "secret_key",
        SECRET,
        "(?<![A-Za-z0-9+/.:-])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/])",
        _HAS_LONG_TOKEN,
        weak=True,
    ),
    PartKind(
        "password",
        SECRET,
        rf"(?i)(?<![a-z])(?:password|passwd|pass|pwd|pin){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        least_chars=3,
        weak=True,
    ),
    PartKind("url_password", SECRET, rf"://{_URL_PART}*+:([^\s/@]++)(?=@)", weak=True),
    PartKind(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user_?name|user|uid|login|client_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        weak=True,
    ),
    PartKind(
        "url_account", IDENTIFIER, rf"://({_URL_PART}++)(?=(?::[^\s/@]*+)?@)", weak=True
    ),
    PartKind(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:://(?:[^\s/@]*+@)?|(?<![a-z])(?:hostname|host|server|endpoint){_ASSIGNMENT_PATTERN})([\w.-]++(?::\d++)?+)(?!://)",
        weak=True,
    ),
)
# Reports include an assignment's key in the span, whereas redaction leaves the key readable.
REPORTED_KINDS = tuple(replace(kind, whole_match=not kind.weak) for kind in KINDS)

# A scope ends at a blank line, a `[section]` header or a `---` separator.
_SCOPE_BREAK = PartKind(
    "break", "break", r"(\n)(?=[ \t\r]*+(?:\n|---|\[[^\]\n]{1,80}\][ \t\r]*+\n))"
)
_SPANS_SCHEMA = "array<struct<kind: string, role: string, start: bigint, end: bigint, weak: boolean, partner_start: bigint>>"


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    kinds: Sequence[PartKind] = KINDS,
    reach: int = DEFAULT_MAX_LINK_DISTANCE,
) -> DataFrame:
    """Add a `spans` column of detected credential parts, sorted by `start` and then by position in `kinds`.

    Each span has `kind`, `role`, `start` and exclusive `end` in code points, `weak`, and `partner_start`,
    the start of the nearest complementary part (the earlier one on a tie, or null if there is none).
    Matches of one kind are leftmost and non-overlapping, but spans of different kinds may overlap.

    Null and empty texts have no spans, and texts are never truncated. No ID column is required, duplicate
    rows are preserved, and empty input produces empty output. An existing `spans` column is replaced, and
    other columns pass through.

    Args:
        reach: Maximum distance between two linked parts, in code points.
    """
    df, restore_columns = isolate_columns(docs, text=text_or_empty(text))
    return restore_columns(_with_spans(df, kinds, reach), "spans")


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    length: str | None = None,
    mask: str = "<SECRET>",
    kinds: Sequence[PartKind] = KINDS,
    reach: int = DEFAULT_MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace each contiguous range covered by `find_secrets` spans with a single `mask`.

    All rows and columns are preserved. Rows without spans, including those with null text, are unchanged.

    Args:
        length: Optional column holding the text length in code points. Recomputed for redacted rows.
    """
    original_length = {"stated_length": identifier(length)} if length else {}
    df, restore_columns = isolate_columns(
        docs, text=text_or_empty(text), original=identifier(text), **original_length
    )
    masked = f"array_join({extract_spans('text', _uncovered_ranges('spans', 'length(text)'))}, {string(mask)})"
    redacted = _with_spans(df, kinds, reach).selectExpr(
        "*", f"if(size(spans) > 0, {masked}, NULL) AS masked"
    )
    new_length = {length: "coalesce(length(masked), stated_length)"} if length else {}
    return restore_columns(
        redacted, **{text: "coalesce(masked, original)"}, **new_length
    )


def _with_spans(df: DataFrame, kinds: Sequence[PartKind], reach: int) -> DataFrame:
    if reach < 0:
        raise ValueError("reach must not be negative")
    is_candidate = _may_contain_credential(kinds)
    empty_spans = f"CAST(array() AS {_SPANS_SCHEMA})"
    scan_columns = {
        "row": F.monotonically_increasing_id(),
        "text": F.make_valid_utf8("text"),
    }
    candidate_docs = checkpoint(df.filter(is_candidate).withColumns(scan_columns))
    findings = _link_nearest_parts(
        checkpoint(_parts(candidate_docs, kinds)), reach
    ).filter("NOT weak OR partner_start IS NOT NULL")
    span = "struct(kind, role, start, end, weak, partner_start) AS span"
    spans_by_row = summarize(
        findings,
        ["row"],
        spans=f"sort_array(collect_list(struct(start, rank, {span}))).span",
    )
    scanned_docs = candidate_docs.join(spans_by_row, "row", "left")
    clean_docs = df.filter(f"NOT ({is_candidate})").selectExpr(
        "*", f"{empty_spans} AS spans"
    )
    return clean_docs.unionByName(
        scanned_docs.selectExpr(*df.columns, f"coalesce(spans, {empty_spans}) AS spans")
    )


def _may_contain_credential(kinds: Sequence[PartKind]) -> str:
    """Return a SQL prefilter for texts that may contain a credential.

    Every link includes a secret, so texts with only weak identifiers and endpoints can be skipped.
    """
    checks_by_prefilter = defaultdict(list)
    for kind in kinds:
        if kind.role == SECRET or not kind.weak:
            checks_by_prefilter[kind.cue].append(f"text RLIKE {string(kind.pattern)}")
    return " OR ".join(
        f"(({prefilter}) AND ({' OR '.join(checks)}))"
        for prefilter, checks in checks_by_prefilter.items()
    )


def _parts(candidate_docs: DataFrame, kinds: Sequence[PartKind]) -> DataFrame:
    """Return one row per candidate part with its interval and scope, dropping weak parts contained in a strong one.

    Spark does not return offsets for extracted matches. Each match gets a `step`, the distance from the
    end of the previous match to its own end, and a running sum converts the steps to offsets.
    """
    matches = ", ".join(
        _extract_matches(kind, rank) for rank, kind in enumerate([*kinds, _SCOPE_BREAK])
    )
    running_window = "OVER (PARTITION BY row ORDER BY start)"
    return (
        candidate_docs.selectExpr("row", f"inline(concat({matches}))")
        .filter("step IS NOT NULL")
        .repartition("row")
        .selectExpr(
            "*",
            "sum(step) OVER (PARTITION BY row, rank ORDER BY ordinal ROWS UNBOUNDED PRECEDING) AS end",
        )
        .filter("chars >= least_chars")
        .selectExpr(
            "row", "rank", "kind", "role", "weak", "end - span_chars AS start", "end"
        )
        .selectExpr(
            "*",
            f"count_if(role = '{_SCOPE_BREAK.role}') {running_window} AS scope",
            f"max(if(weak, 0, end)) {running_window} AS covered_until",
        )
        .filter(f"role != '{_SCOPE_BREAK.role}' AND (NOT weak OR end > covered_until)")
        .drop("covered_until")
    )


def _extract_matches(kind: PartKind, rank: int) -> str:
    pattern = string(kind.pattern)
    match_arrays = f"regexp_extract_all(text, {pattern}, 0), regexp_extract_all(text, {pattern}, 1)"
    match_length = "length(found['1'])"
    part_length = "length(found['2'])"
    return f"""transform(arrays_zip(split(text, {pattern}), {match_arrays}), (found, ordinal) -> named_struct(
        'rank', {rank}, 'kind', {string(kind.name)}, 'role', {string(kind.role)}, 'weak', {kind.weak},
        'least_chars', {kind.least_chars}, 'ordinal', ordinal,
        'step', length(found['0']) + {match_length}, 'chars', {part_length}, 'span_chars', {match_length if kind.whole_match else part_length}))"""


def _link_nearest_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Link each part to its nearest complementary part within `reach` code points.

    Two parts are close enough if their intervals overlap when extended by `reach`. Such intervals share
    a bin, so the range join becomes an equi-join with the rows per join key bounded by the bin size.
    """
    bin_size = max(reach, DEFAULT_MAX_LINK_DISTANCE)
    binned = parts.selectExpr(
        "*",
        f"explode(sequence(start DIV {bin_size}, (end + {reach}) DIV {bin_size})) AS bin",
    )
    left = binned.selectExpr("*", f"role != '{SECRET}' AS seeks_secret")
    right = binned.selectExpr(
        "struct(row, scope, bin) AS place",
        f"role = '{SECRET}' AS is_secret",
        "start AS other_start",
        "end AS other_end",
    )
    distance = "greatest(other_start - end, start - other_end, 0)"
    keys_match = " AND ".join(f"{key} = place.{key}" for key in ("row", "scope", "bin"))
    pairs = left.join(
        right,
        F.expr(f"{keys_match} AND seeks_secret = is_secret AND {distance} <= {reach}"),
        "left",
    )
    nearest = f"min_by(other_start, struct({distance}, other_start)) FILTER (WHERE other_start IS NOT NULL)"
    return summarize(
        pairs,
        ["row", "rank", "kind", "role", "weak", "start", "end"],
        partner_start=nearest,
    )


def _uncovered_ranges(spans: str, length: str) -> str:
    """Return SQL for the ranges before, between and after possibly overlapping spans.

    With starts and ends sorted independently, a gap exists exactly where a start exceeds the previous end.
    """
    gaps = f"""zip_with(array_prepend(sort_array({spans}.end), 0L), array_append({spans}.start, bigint({length})),
        (start, end) -> named_struct('start', start, 'end', end))"""
    return f"filter({gaps}, (gap, place) -> gap.start < gap.end OR place IN (0, size({spans})))"
