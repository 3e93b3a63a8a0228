"""Brute-force reference implementations of the corpus operators."""

import base64
import math
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from pathlib import Path

import tiktoken

from tallywharf.llm.byte_bpe import SPLIT_PATTERN


def words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def meets_jaccard_threshold(left: set, right: set, threshold: float) -> bool:
    return len(left & right) >= Fraction(str(threshold)) * len(left | right)


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(
    texts: dict[int, str | None], width: int, threshold: float
) -> list[tuple]:
    shingles = {}
    inverted_index = defaultdict(set)
    edges = []
    for doc_id, text in texts.items():
        tokens = words(text, lower=True)
        shingles[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        candidates = set().union(
            *(inverted_index[shingle] for shingle in shingles[doc_id])
        )
        edges += [
            (doc_id, other)
            for other in candidates
            if meets_jaccard_threshold(shingles[doc_id], shingles[other], threshold)
        ]
        for shingle in shingles[doc_id]:
            inverted_index[shingle].add(doc_id)
    cluster_ids = connected_components(texts, edges)
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    ]


def without_repeated_lines(
    texts: dict[int, str | None], threshold: float
) -> dict[int, str | None]:
    seen_by_size, deduplicated = defaultdict(set), {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in (text or "").split("\n"):
            tokens = frozenset(words(line, lower=True))
            sizes = range(
                int(len(tokens) * threshold), int(len(tokens) / threshold) + 2
            )
            if not (
                tokens
                and any(
                    meets_jaccard_threshold(tokens, other, threshold)
                    for size in sizes
                    for other in seen_by_size[size]
                )
            ):
                retained_lines.append(line)
            seen_by_size[len(tokens)].add(tokens)
        deduplicated[doc_id] = text and "\n".join(retained_lines)
    return deduplicated


def text_statistics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len(b"".join(tokens).decode()),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def unigram_scores(
    training_texts: Iterable[str | None], texts: Iterable[str | None]
) -> list[tuple[int, int, float]]:
    counts = Counter(
        token for text in training_texts for token in [*words(text, lower=True), None]
    )
    total = counts.total() + len(counts) + 1
    freqs_by_doc = (
        [counts[token] for token in [*words(text, lower=True), None]] for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / total) for count in freqs),
        )
        for freqs in freqs_by_doc
    ]


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoding(path: Path) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        path.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
