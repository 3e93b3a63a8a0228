"""Credential detection using three regex rules and a likelihood model of learned formats.

One automaton per format is trained on labelled credentials. Every long run of credential characters in the corpus,
except plain numbers, is then scored by the likelihood ratio of its best format to a byte bigram model of the corpus.
"""

import random
import re
import string
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywharf.llm.automata import Automaton, learn_automaton
from tallywharf.llm.batches import rebatch_by_size, raw_bytes

# Rules that need no model. Maps each kind to a regex whose last group is the secret, and the secret's minimum length.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "learned"
CANDIDATE_PATTERN = r"([A-Za-z0-9+/_-]{16,})"

_BASE62 = string.ascii_letters + string.digits
# Widely used key formats: the fixed prefix, the alphabet of the random body, and the body's lengths.
COMMON_FORMATS = {
    "cloud_access_key": ("AKIA", string.ascii_uppercase + "234567", (16,)),
    "cloud_api_key": ("AIza", _BASE62 + "_-", (35,)),
    "code_host_token": ("ghp_", _BASE62, (36,)),
    "payment_key": ("sk_live_", _BASE62, (24,)),
    "base64_key": ("", _BASE62 + "+/", (32, 40, 43)),
    "lower_hex_key": ("", "0123456789abcdef", (32, 40, 64)),
    "upper_hex_key": ("", "0123456789ABCDEF", (32, 40, 64)),
}

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "format": pa.string(),
        "bits": pa.float64(),
        "value_start": pa.int64(),
    }
)
_SPAN_DDL = "struct<kind string, start bigint, end bigint, format string, bits double, value_start bigint>"


class SecretModel(NamedTuple):
    """One automaton per format, and a background model of log2 byte transition probabilities in ordinary text."""

    formats: dict[str, Automaton]
    background: np.ndarray

    def best_format(self, value: bytes) -> tuple[float, str | None]:
        """Return the best format's log2 likelihood ratio against the background model for ``value``, and its name."""
        padded = np.frombuffer(b" " + value + b" ", np.uint8)
        baseline = float(self.background[padded[:-1], padded[1:]].sum())
        scores = (
            (automaton.log_likelihood(value) - baseline, name)
            for name, automaton in self.formats.items()
        )
        return max(scores, default=(-np.inf, None))


def generate_synthetic_credentials(n_per_format: int = 200) -> dict[str, list[str]]:
    """Generate random labelled examples of the ``COMMON_FORMATS``. None is a real key."""
    rng = random.Random(0)
    return {
        name: [
            prefix + "".join(rng.choices(alphabet, k=rng.choice(lengths)))
            for _ in range(n_per_format)
        ]
        for name, (prefix, alphabet, lengths) in COMMON_FORMATS.items()
    }


def sample_corpus_credentials(
    docs: DataFrame, max_per_kind: int = 500, max_length: int = 256
) -> dict[str, list[str]]:
    """Sample values matched by ``RULES`` as labelled examples of the formats used in the corpus.

    Returns up to ``max_per_kind`` distinct values of each kind, each at most ``max_length`` characters long. Values
    without a digit are excluded, since those are mostly ordinary words that follow a keyword.
    """

    def extract_credentials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            records = [
                {"kind": kind, "value": match[match.lastindex]}
                for _, kind, match in _find_rule_matches(batch["text"])
            ]
            yield pa.RecordBatch.from_pylist(
                records, pa.schema({"kind": pa.string(), "value": pa.string()})
            )

    values = docs.select("text").mapInArrow(
        extract_credentials, "kind string, value string"
    )
    values = values.filter(
        (F.length("value") <= max_length) & F.col("value").rlike("[0-9]")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    )
    sample = values.withColumn("place", rank).filter(F.col("place") <= max_per_kind)
    return dict(
        sample.groupBy("kind").agg(F.sort_array(F.collect_list("value"))).collect()
    )


def train_secret_model(
    docs: DataFrame, credentials: Mapping[str, Sequence[str]]
) -> SecretModel:
    """Train the automata on ``credentials`` (examples by format name) and the background model on all ``docs``."""
    pairs = (
        docs.select("text")
        .mapInArrow(_count_byte_pairs, "pair bigint, count bigint")
        .groupBy("pair")
        .sum("count")
    )
    counts = np.zeros(1 << 16)
    pair, count = (column.to_numpy() for column in pairs.toArrow().columns)
    counts[pair] = count
    counts = counts.reshape(256, 256)
    # Smooth rare bytes towards a uniform distribution over printable characters, then interpolate all bytes with it.
    uniform_prob = 1 / len(string.printable)
    transition_probs = (counts + 100 * uniform_prob) / (
        counts.sum(axis=1, keepdims=True) + 100
    )
    formats = {
        name: learn_automaton(list(map(str.encode, values)))
        for name, values in credentials.items()
        if values
    }
    return SecretModel(formats, np.log2(0.9 * transition_probs + 0.1 * uniform_prob))


def scan_secrets(
    docs: DataFrame, model: SecretModel, min_bits: float = 24
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, the spans found in its full ``text``, ordered by start, then kind.

    A span has a ``kind``, and a ``start`` and exclusive ``end`` in code points. Each of the ``RULES`` matches left to
    right without overlap. An assignment's span starts at the keyword, and the secret itself at ``value_start``. A
    candidate not covered by a rule's span is added as kind ``learned`` if ``bits``, the log2 likelihood ratio of its
    best ``format`` to the background model, is at least ``min_bits``.

    Null and empty texts have no spans. Rows are scanned independently, so null IDs and duplicate rows pass through.
    Other columns are ignored. No shuffle is required.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            matches_by_row: list[list[tuple[str, re.Match]]] = [
                [] for _ in range(len(batch))
            ]
            for row, kind, match in _find_rule_matches(batch["text"]):
                matches_by_row[row].append((kind, match))
            for row, match in _find_matches(batch["text"], CANDIDATE_PATTERN):
                if any(map(str.isalpha, match[0])):
                    matches_by_row[row].append((LEARNED_KIND, match))
            spans = [
                list(_score_spans(matches, model, min_bits))
                for matches in matches_by_row
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "secrets": pa.array(spans, pa.list_(_SPAN_TYPE)),
                }
            )

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(
        scan_partition, f"doc_id {texts.dtypes[0][1]}, secrets array<{_SPAN_DDL}>"
    )


def _score_spans(
    matches: list[tuple[str, re.Match]], model: SecretModel, min_bits: float
) -> Iterator[tuple]:
    covered_end = 0
    for kind, match in sorted(matches, key=lambda item: item[1].start()):
        start, end = match.span()
        if kind != LEARNED_KIND or end > covered_end:
            bits, format_name = model.best_format(match[match.lastindex].encode())
            if kind != LEARNED_KIND or bits >= min_bits:
                covered_end = max(covered_end, end)
                yield kind, start, end, format_name, bits, match.start(match.lastindex)


def _find_rule_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    for kind, (pattern, min_length) in RULES.items():
        for row, match in _find_matches(texts, pattern):
            if len(match[match.lastindex]) >= min_length:
                yield row, kind, match


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, using Arrow's faster regex engine to prefilter to the few matching texts."""
    finditer = re.compile(pattern, re.ASCII).finditer
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield from (
            (row, match)
            for match in finditer(
                texts[row].as_buffer().to_pybytes().decode(errors="replace")
            )
        )


def _count_byte_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in rebatch_by_size(batches, "text"):
        data, offsets = raw_bytes(batch["text"])
        padded = np.insert(data, offsets, ord(" "))
        counts += np.bincount(
            padded[:-1].astype(np.uint16) << 8 | padded[1:], minlength=len(counts)
        )
    yield pa.record_batch({"pair": np.flatnonzero(counts), "count": counts[counts > 0]})
