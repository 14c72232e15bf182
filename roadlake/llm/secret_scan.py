"""Secret detection that uses corpus-wide ownership counts to tell live credentials from examples.

Regex rules find candidates, then distinct repositories and owners are counted per candidate hash.
A value shared by many unrelated owners was copied from documentation, whereas a real credential is
specific to its owner. Filtering on this signal makes it practical to scan for generic high-entropy
strings too.
"""

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.tables import document_key, stored, text_or_empty
from roadlake.llm.texts import map_text_batches
from roadlake.operators.joins import attach


class SecretRule(NamedTuple):
    """A regex rule whose last capture group, or whole match, is the secret value.

    ``shortest`` is the minimum value length. ``hint`` is a cheap prefilter regex that matches every
    text containing such a value. Matches of high-confidence (``certain``) rules are always
    reported; other matches only when ownership counts suggest that they are live.
    """

    kind: str
    pattern: str
    shortest: int
    hint: str
    certain: bool


_ASSIGNMENT_PATTERN = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# The published prefixes of common code-hosting, chat, payment and cloud tokens.
_TOKEN_PREFIX_PATTERN = (
    r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|hf_|npm_)"
)

RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, 8, _ASSIGNMENT_PATTERN, True),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16, r"AKIA", True),
    SecretRule("hex", r"[0-9a-f]{32,}", 32, r"[0-9a-f]{32}", True),
    SecretRule(
        "vendor",
        rf"\b{_TOKEN_PREFIX_PATTERN}[A-Za-z0-9_-]+",
        24,
        rf"{_TOKEN_PREFIX_PATTERN}[A-Za-z0-9_-]{{12}}",
        False,
    ),
    SecretRule(
        "url", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", 8, r"://[^\s:/@]+:[^\s:/@]+@", False
    ),
    SecretRule("random", r"[A-Za-z0-9+/]{32,}={0,2}", 32, r"[A-Za-z0-9+/]{32}", False),
)
SECRET_KINDS = tuple(rule.kind for rule in RULES)
HIGH_CONFIDENCE_KINDS = tuple(rule.kind for rule in RULES if rule.certain)

# In bits per character. Values below the first threshold are placeholders; bare strings at or
# above the second are considered random.
PLACEHOLDER_ENTROPY_THRESHOLD = 2.5
HIGH_ENTROPY_THRESHOLD = 4.3

CANDIDATES_SCHEMA = (
    "array<struct<start: bigint, rule: int, end: bigint, value_start: bigint, digest: binary,"
    " entropy: double>>"
)


def entropy(value: str) -> float:
    """Return the Shannon entropy of a string in bits per character."""
    return sum(n * math.log2(len(value) / n) for n in Counter(value).values()) / len(
        value
    )


def _looks_random(value: str) -> bool:
    has_all_classes = all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_classes and entropy(value) >= HIGH_ENTROPY_THRESHOLD


def find_candidates(text: str) -> list[dict]:
    """Return the leftmost, non-overlapping matches of each rule, with offsets in code points.

    A low-confidence match is skipped if it is fully covered by matches of earlier rules.
    """
    candidates, covered = [], bytearray(len(text))
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            (start, end), value = match.span(match.re.groups), match[match.re.groups]
            if (
                len(value) < rule.shortest
                or rule.kind == "random"
                and not _looks_random(value)
            ):
                continue
            if rule.certain or 0 in covered[start:end]:
                covered[start:end] = b"\1" * len(value)
                candidates.append(
                    {
                        "start": match.start() if rule.certain else start,
                        "rule": rule_index,
                        "end": end,
                        "value_start": start,
                        "digest": hashlib.sha256(value.encode()).digest()[:16],
                        "entropy": entropy(value),
                    }
                )
    return candidates


def _scan(docs: DataFrame, owner: Column | str, repository: Column | str) -> DataFrame:
    """Return each row's key, owner, repository and candidates.

    Secret values leave the task only as hashes.
    """
    prefilter_pattern = "|".join(rule.hint for rule in RULES)

    def scan_batch(batch: pa.Table) -> dict:
        prefilter_mask = pc.match_substring_regex(batch["text"], prefilter_pattern)
        texts = iter(batch["text"].filter(prefilter_mask).cast(pa.binary()).to_pylist())
        candidates = [
            find_candidates(next(texts).decode(errors="replace")) if matched else []
            for matched in prefilter_mask.to_pylist()
        ]
        return {
            **{name: batch[name] for name in batch.column_names},
            "candidates": candidates,
        }

    owner, repository = (
        F.col(c) if isinstance(c, str) else c for c in (owner, repository)
    )
    keyed_docs = docs.select(
        document_key().alias("doc"),
        owner.cast("string").alias("owner"),
        repository.cast("string").alias("repository"),
        text_or_empty().alias("text"),
    )
    schema = (
        "doc struct<doc_id: bigint, version: bigint>, owner string, repository string"
    )
    return stored(
        map_text_batches(
            keyed_docs, scan_batch, f"{schema}, candidates {CANDIDATES_SCHEMA}"
        )
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Return ``n_repositories`` and ``n_owners`` for each ``digest``.

    Each level is pre-aggregated before its shuffle to avoid skew from common values or large owners.
    """
    return (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .agg(F.count("*").alias("n_repositories"))
        .groupBy("digest")
        .agg(
            F.sum("n_repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )


def _build_findings(
    scanned: DataFrame, min_example_owners: int, min_example_repos: int
) -> DataFrame:
    """Return ``doc`` and its sorted ``secrets`` for each document with at least one finding."""
    candidates = scanned.select("doc", "owner", "repository", F.inline("candidates"))
    is_example = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repos
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("entropy") < PLACEHOLDER_ENTROPY_THRESHOLD, "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    secret = F.struct(
        "start",
        "rule",
        "kind",
        "end",
        "value_start",
        "verdict",
        "n_repositories",
        "n_owners",
    )
    sorted_secrets = F.array_sort(F.collect_set(secret))
    return (
        attach(candidates, count_repositories_and_owners(candidates), ["digest"])
        .withColumns(
            {"verdict": verdict, "kind": F.get(F.lit(list(SECRET_KINDS)), "rule")}
        )
        .filter(
            F.col("kind").isin(*HIGH_CONFIDENCE_KINDS)
            | F.col("verdict").isin("live", "shared")
        )
        .groupBy("doc")
        .agg(
            F.transform(sorted_secrets, lambda s: s.dropFields("rule")).alias("secrets")
        )
    )


def scan_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    min_example_owners: int = 3,
    min_example_repos: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``secrets``, sorted by start offset, then rule order.

    Each secret has a ``kind``; ``start``, exclusive ``end`` and ``value_start`` offsets in code
    points; ``n_repositories`` and ``n_owners`` counts for its value; and a ``verdict``:

    - ``example``: at least ``min_example_owners`` owners and ``min_example_repos`` repositories;
    - ``placeholder``: entropy too low for a real key;
    - ``live``: a single owner;
    - ``shared``: a few owners, for example after a fork.

    All null owners count as one owner, and an owner's null repositories as one repository.
    """
    scanned = _scan(docs, owner, repository)
    findings = _build_findings(scanned, min_example_owners, min_example_repos)
    empty_secrets = F.array().cast(findings.schema["secrets"].dataType)
    return attach(scanned.select("doc"), findings, ["doc"], "left").select(
        "doc.doc_id", F.coalesce("secrets", empty_secrets).alias("secrets")
    )


def masked(text: Column, secrets: Column, mask: str) -> Column:
    """Replace each secret value in ``text`` with ``mask``. Overlapping values share one mask."""
    starts = F.array_sort(secrets["value_start"])
    ends = F.array_sort(secrets["end"])
    # With both arrays sorted, any text between an end and the next start is outside all secrets.
    gaps = F.zip_with(
        F.array_prepend(ends, F.lit(0).cast("long")),
        F.array_append(starts, F.length(text).cast("long") + 1),
        lambda end, start: F.when(
            (start > end) | (end == 0), F.substr(text, end + 1, start - end)
        ),
    )
    return F.array_join(gaps, mask)


def redact_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    min_example_owners: int = 3,
    min_example_repos: int = 5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Mask the secrets that ``scan_secrets`` reports in ``text``, keeping all rows and columns."""
    findings = _build_findings(
        _scan(docs, owner, repository), min_example_owners, min_example_repos
    )
    findings = stored(findings)
    n_secrets = findings.agg(F.sum(F.size("secrets"))).first()[0] or 0
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key().alias("doc"))
    text = F.col("row.text")
    secrets = F.col("secrets")
    text = F.when(secrets.isNull(), text).otherwise(masked(text, secrets, mask))
    return (
        attach(keyed_docs, findings, ["doc"], "left", n_secrets)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
