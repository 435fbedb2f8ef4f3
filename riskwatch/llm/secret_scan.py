"""Secret detection and redaction with a trigram index, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query. An inverted index maps the queried
trigrams to documents, and intersecting the postings gives each rule's candidates. The rule's regex
only runs on those candidates. A rule with no required trigram falls back to a full scan.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.llm.tables import (
    doc_id,
    evaluate_once,
    select_id_and_text,
    lookup,
    text_or_empty,
)
from riskwatch.llm.trigram_queries import MATCH_ALL, trigram_query


class Rule(NamedTuple):
    """A secret detection rule. ``pattern`` is a Java regex that must not match the empty string.

    A match is dropped if its capture ``group`` has fewer than ``min_length`` characters. Do not
    nest character classes: trigrams come from Python's regex parser, which treats them differently.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)

# Published credential formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)

DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)
PLACEHOLDER = "[REDACTED]"

_PAGE_CHARS = 256


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return each document's secret ``spans``: structs of ``kind``, ``start`` and exclusive ``end``.

    A span covers the full match, with offsets in code points. Each rule yields its leftmost
    non-overlapping matches; matches of different rules may overlap. Spans are sorted by start, then
    by rule order. Null or empty texts have no spans. Returns one row per input row, even for null
    or duplicate ids. Other input columns are dropped.
    """
    return _with_spans(select_id_and_text(docs), rules).select("doc_id", "spans")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved. ``n_chars``, if present, is updated for redacted rows. Rows
    without a secret, including those with a null text, are unchanged.
    """
    scanned_df = _with_spans(
        docs.select(F.struct("*").alias("row"), doc_id(), text_or_empty()), rules
    )
    redacted = F.when(
        F.size("spans") > 0, _redact_spans(F.col("text"), F.col("spans"), placeholder)
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return (
        scanned_df.withColumn("redacted", redacted)
        .select(row.alias("row"))
        .select("row.*")
    )


def trigram_postings(df: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Build an inverted index of (``trigram``, ``doc_key``) postings for the given trigrams."""
    lowercased_df = df.select("doc_key", F.lower("text").alias("folded"))
    matches = [
        F.when(F.col("folded").contains(trigram), trigram)
        for trigram in sorted(trigrams)
    ]
    exploded = F.explode(F.array(*matches).cast("array<string>")).alias("trigram")
    return lowercased_df.select(exploded, "doc_key").dropna()


def _with_spans(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``spans`` column with the matches of all rules.

    The join key includes the id so that duplicate texts are spread across tasks. Hash collisions
    only add candidates.
    """
    df = df.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    queries = {
        rule_id: trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if indexed_queries:
        trigrams = set().union(
            *[query.trigrams() for query in indexed_queries.values()]
        )
        candidate_rules = [
            F.when(query.holds_for(F.col("found")), rule_id)
            for rule_id, query in indexed_queries.items()
        ]
        candidates_df = (
            trigram_postings(df, trigrams)
            .groupBy("doc_key")
            .agg(F.collect_set("trigram").alias("found"))
            .select(
                "doc_key", F.array_compact(F.array(*candidate_rules)).alias("rules")
            )
            .filter(F.size("rules") > 0)
        )
        df = lookup(df, candidates_df, "doc_key", "left")

    def apply_rule(rule_id: int, rule: Rule) -> Column:
        is_candidate = (
            F.array_contains("rules", rule_id)
            if rule_id in indexed_queries
            else F.lit(True)
        )
        text = F.col("text")
        return F.when(
            is_candidate,
            F.when(text.rlike(rule.pattern), _find_match_spans(text, rule, rule_id)),
        )

    spans_by_rule = F.array(
        *[apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules)]
    )
    spans = F.transform(
        F.sort_array(F.flatten(F.array_compact(spans_by_rule))),
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return df.withColumn("spans", spans)


def _find_match_spans(text: Column, rule: Rule, rule_id: int) -> Column:
    """Derive a rule's spans from match and gap lengths, as Spark does not expose match offsets."""

    def get_lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    match_lengths = get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0))
    group_lengths = get_lengths(
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    )
    deltas = F.zip_with(
        get_lengths(F.split(text, rule.pattern)),
        match_lengths,
        lambda gap, length: gap + length,
    )
    matches = F.arrays_zip(
        _running_totals(deltas).alias("end"),
        match_lengths.alias("length"),
        group_lengths.alias("judged"),
    )
    return F.transform(
        F.filter(matches, lambda match: match["judged"] >= rule.min_length),
        lambda match: F.struct(
            (match["end"] - match["length"]).alias("start"),
            F.lit(rule_id).alias("rule"),
            match["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    )


def _running_totals(values: Column) -> Column:
    return _prefix_scan(
        values, lambda value, previous: value + F.coalesce(previous, F.lit(0))
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n) by doubling the stride.

    Appending to an array in ``aggregate`` would copy it for every element.
    """

    def apply_stride(acc: Column, stride: Column) -> Column:
        combined = F.transform(
            acc, lambda value, i: combine(value, F.get(acc, i - stride))
        )
        return F.when(stride < F.size(acc), combined).otherwise(acc)

    return F.aggregate(F.lit([1 << power for power in range(31)]), values, apply_stride)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the text between spans with ``placeholder``, treating overlapping spans as one."""
    running_max_ends = _prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)

    def extract_gaps(pages: Column) -> Column:
        starts = F.array_append(spans["start"], F.length(text))
        return F.zip_with(
            running_max_ends,
            starts,
            lambda prev_end, start: _paged_substring(pages, prev_end, start),
        )

    text_pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    return F.array_join(evaluate_once(text_pages, extract_gaps), placeholder)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return a substring of a text split into fixed-size pages, or null if ``end < start``.

    ``substr`` on the full text would count code points from the beginning for every substring.
    """
    first_page = (start / _PAGE_CHARS).cast("int")
    offset = start % _PAGE_CHARS
    spanned_pages = F.slice(
        pages, first_page + 1, (end / _PAGE_CHARS).cast("int") - first_page + 1
    )
    return F.when(
        end >= start, F.substr(F.array_join(spanned_pages, ""), offset + 1, end - start)
    )
