"""Credential scanning with a trigram inverted index, using only built-in Spark functions.

Each rule's regex is converted to a Boolean query over trigrams. Intersecting the postings of those
trigrams gives the rule's candidate documents, and the regex runs only on those candidates.
A rule with no required trigram runs on every document.
"""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.tables import pack_row, unpack_rows, text_or_empty
from shiftledger.llm.trigram_queries import MATCH_ALL, TrigramQuery, build_trigram_query

SECRETS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as leftmost, non-overlapping, non-empty matches of a Java regex.

    The secret is the capture `group` of `pattern`, and must end where the match ends. A match whose
    secret is shorter than `min_length` is dropped, but still consumes its text. The reported span
    covers the secret, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Rules for publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", "gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1, min_length=4),
)
RULES = GENERIC_RULES + FORMAT_RULES


def with_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`), in code points with `end` exclusive.

    Secrets are sorted by start, then by rule order; different kinds may overlap. Empty text yields
    an empty array. `index` is a precomputed `build_trigram_index` result for the same documents. If
    it is omitted, only the trigrams that the rules need are indexed.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    query_trigrams = set().union(*(query.trigrams() for query in queries))
    if index is None:
        index = build_trigram_index(docs, query_trigrams)
    candidates_df = _find_candidate_docs(
        index.filter(F.col("trigram").isin(sorted(query_trigrams))), queries
    )
    joined_df = docs.select(_doc_key(), pack_row()).join(
        candidates_df, "doc_key", "left"
    )

    def apply_rule(rule_index: int) -> Column:
        should_scan = F.lit(queries[rule_index] == MATCH_ALL) | F.get(
            "admitted", rule_index
        )
        return F.when(
            should_scan,
            _find_secret_spans(
                F.col("row.text").cast("string"), rules[rule_index], rule_index
            ),
        )

    spans = F.flatten(F.array_compact(F.array(*map(apply_rule, range(len(rules))))))
    secrets = F.transform(
        F.array_sort(spans), lambda s: F.struct(s["kind"], s["start"], s["end"])
    )
    return unpack_rows(
        joined_df.withColumn("secrets", secrets.cast(SECRETS_SCHEMA)), "secrets"
    )


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build (`trigram`, `doc_key`) postings for the lowercase `trigrams` (default: all ASCII)."""
    pattern = (
        r"\p{ASCII}{3}" if trigrams is None else _build_trie_regex(sorted(trigrams))
    )
    matches = F.regexp_extract_all(text_or_empty(), F.lit(f"(?i)(?=({pattern}))"))
    lowercase_trigrams = F.array_distinct(
        F.transform(F.array_distinct(matches), lambda t: F.lower(t))
    )
    # A plain explode would run the extraction twice, once just to filter out rows with no trigrams.
    keyed_df = docs.select(_doc_key(), lowercase_trigrams.alias("trigrams"))
    return keyed_df.select(
        F.explode_outer("trigrams").alias("trigram"), "doc_key"
    ).dropna()


def _doc_key() -> Column:
    """Return the hashed join key. Collisions merge postings, which can only add candidates."""
    return F.xxhash64("doc_id", "text").alias("doc_key")


def _build_trie_regex(texts: Sequence[str]) -> str:
    """Build a regex for sorted, equal-length strings, structured as a trie so it fails fast."""
    if not texts:
        return "(?!)"
    if not texts[0]:
        return ""
    branches = (
        rf"\x{ord(first_char):02x}" + _build_trie_regex([text[1:] for text in group])
        for first_char, group in groupby(texts, key=operator.itemgetter(0))
    )
    return f"(?:{'|'.join(branches)})"


def _find_candidate_docs(
    postings: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Evaluate the queries per document, to avoid collecting a common trigram's posting list."""

    def build_predicate(term: str | TrigramQuery) -> Column:
        if isinstance(term, str):
            return F.array_contains("trigrams", term)
        combine = operator.and_ if term.needs_all else operator.or_
        return reduce(combine, map(build_predicate, term.terms))

    predicates = [
        F.lit(False) if query == MATCH_ALL else build_predicate(query)
        for query in queries
    ]
    doc_trigrams_df = postings.groupBy("doc_key").agg(
        F.collect_set("trigram").alias("trigrams")
    )
    match_flags_df = doc_trigrams_df.select(
        "doc_key", F.array(*predicates).alias("admitted")
    )
    return match_flags_df.filter(F.array_contains("admitted", True))


def _find_secret_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Find a rule's secret spans. End offsets are the prefix sums of the gap and match lengths."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    offset_deltas = F.zip_with(
        F.split(text, pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )
    lengths = F.zip_with(
        matches,
        F.regexp_extract_all(text, pattern, rule.group),
        lambda match, secret: F.when(
            F.length(secret) >= rule.min_length,
            F.length(match if rule.whole_match else secret),
        ),
    )
    spans = F.zip_with(
        _prefix_sums(offset_deltas),
        lengths,
        lambda end, length: F.struct(
            (end - length).alias("start"),
            F.lit(rule_index).alias("rule"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    )
    valid_spans = F.filter(spans, lambda span: span["start"].isNotNull())
    return F.when(text.rlike(rule.pattern), valid_spans)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling in O(n log n); repeated appends would be O(n^2)."""

    def scan_step(sums: Column, stride: Column) -> Column:
        next_sums = F.transform(
            sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride))
        )
        return F.when(stride < F.size(sums), next_sums).otherwise(sums)

    return F.aggregate(F.lit([1 << power for power in range(31)]), values, scan_step)
