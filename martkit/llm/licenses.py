"""Detect license texts and notices in documents using the Dice coefficient over word bigrams.

A notice is a small part of a document, so templates are compared with passages: consecutive
sentences or lines, up to the full text. Two bigram multisets can reach a coefficient of ``t`` only
if the smaller is at least ``t / (2 - t)`` times the size of the larger. This bound allows two
lossless pruning steps: a template is a candidate only if the document contains that fraction of its
bigrams, and a passage is compared only with candidates of similar size. Documents are never
shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_sort, col, get

from martkit.llm.batches import apply_text_udf
from martkit.llm.documents import normalized_words
from martkit.llm.license_templates import default_templates

THRESHOLD = 0.8

# Cap the total template size, since templates are shipped to every executor. The full set of SPDX
# texts uses a fifth of this limit.
MAX_TEMPLATE_WORDS = 4_000_000

SENTENCE_END = re.compile(r"[\r\n]\s*|[.!?][\"')\]]*\s+")

# Map spelling variants to their canonical form.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "https": "http",
}


class Template(NamedTuple):
    """The bigram multiset and total bigram count of one license text or notice."""

    size: int
    license: str
    bigrams: Counter


class Match(NamedTuple):
    """A license match for the passage at code point offsets ``[start, end)``."""

    license: str
    dice: float
    start: int
    end: int


class Sentence(NamedTuple):
    """A sentence or line with at least one word."""

    start: int
    end: int
    words: list[str]


def tokenize_license_text(text: str) -> list[str]:
    """Tokenize text, normalizing case and spelling and dropping punctuation and comment markers."""
    words = normalized_words(text)
    return (
        words
        if SPELLINGS.keys().isdisjoint(words)
        else list(map(SPELLINGS.get, words, words))
    )


class LicenseScanner:
    """Match text against templates, given as ``(license, text)`` pairs and stored in size order."""

    def __init__(
        self,
        templates: Iterable[tuple[str, str]] | None = None,
        threshold: float = THRESHOLD,
    ):
        raw_templates = default_templates() if templates is None else templates
        license_bigrams = [
            (name, Counter(pairwise(tokenize_license_text(text or ""))))
            for name, text in raw_templates
        ]
        valid_templates = (
            Template(counts.total(), name, counts)
            for name, counts in license_bigrams
            if name and counts
        )
        self.templates = sorted(valid_templates, key=lambda template: template.size)
        if sum(template.size for template in self.templates) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                "too many templates for one scan; scan for a part of them at a time"
            )
        self.threshold = threshold
        self.least_ratio = threshold / (2 - threshold) - 1e-9
        # Prefix filtering: any text with enough overlap contains one of the template's rarest bigrams.
        frequencies = Counter(
            bigram for template in self.templates for bigram in template.bigrams
        )
        self.by_rare_bigram = defaultdict(set)
        for index, template in enumerate(self.templates):
            rarest_first = sorted(
                template.bigrams.elements(),
                key=lambda b: (frequencies[b], -len("".join(b))),
            )
            for bigram in rarest_first[
                : int(template.size * (1 - self.least_ratio)) + 1
            ]:
                self.by_rare_bigram[bigram].add(index)
        self.known = frozenset(frequencies)

    def scan(self, text: str) -> list[Match]:
        """Return the best non-overlapping matches in descending order of Dice coefficient.

        Ties are broken by longest passage, then license name, then earliest start offset.
        """
        candidates = self._candidates(text)
        if not candidates:
            return []
        matches = self._passages(_split_sentences(text), candidates)
        selected, covered_mask = [], bytearray(len(text))
        for match in sorted(
            matches, key=lambda m: (-m.dice, m.start - m.end, m.license, m.start)
        ):
            if covered_mask.find(1, match.start, match.end) < 0:
                covered_mask[match.start : match.end] = b"\1" * (
                    match.end - match.start
                )
                selected.append(match)
        return selected

    def _candidates(self, text: str) -> list[Template]:
        bigram_counts = Counter(
            filter(self.known.__contains__, pairwise(tokenize_license_text(text)))
        )
        indices = set().union(
            *(self.by_rare_bigram.get(bigram, ()) for bigram in bigram_counts)
        )
        max_size = bigram_counts.total() / self.least_ratio
        return [
            template
            for template in map(self.templates.__getitem__, sorted(indices))
            if template.size <= max_size
            and _count_shared_bigrams(bigram_counts, template)
            >= self.least_ratio * template.size
        ]

    def _passages(
        self, sentences: Sequence[Sentence], templates: Sequence[Template]
    ) -> Iterator[Match]:
        template_sizes = [template.size for template in templates]
        template_bigrams = set().union(*(template.bigrams for template in templates))
        for start_idx, start_sentence in enumerate(sentences):
            bigram_counts = Counter()
            passage_size = -1
            prev_tail = []
            for end_idx in range(start_idx, len(sentences)):
                words = sentences[end_idx].words
                passage_size += len(words)
                lo = bisect_left(template_sizes, passage_size * self.least_ratio)
                if lo == len(template_sizes):
                    break
                bigram_counts.update(
                    filter(template_bigrams.__contains__, pairwise(prev_tail + words))
                )
                if prev_tail and not bigram_counts:
                    break
                prev_tail = words[-1:]
                hi = bisect_right(
                    template_sizes, bigram_counts.total() / self.least_ratio
                )
                for template in templates[lo:hi]:
                    dice = (
                        2
                        * _count_shared_bigrams(bigram_counts, template)
                        / (passage_size + template.size)
                    )
                    if dice >= self.threshold:
                        yield Match(
                            template.license,
                            dice,
                            start_sentence.start,
                            sentences[end_idx].end,
                        )


def _count_shared_bigrams(bigram_counts: Counter, template: Template) -> int:
    return sum(
        min(bigram_counts[b], template.bigrams[b])
        for b in bigram_counts.keys() & template.bigrams.keys()
    )


def _split_sentences(text: str) -> list[Sentence]:
    boundaries = [0, *(match.end() for match in SENTENCE_END.finditer(text)), len(text)]
    segments = (
        (start, text[start:end].rstrip()) for start, end in pairwise(boundaries)
    )
    sentences = (
        Sentence(start, start + len(segment), tokenize_license_text(segment))
        for start, segment in segments
    )
    return [sentence for sentence in sentences if sentence.words]


def license_matches(scanner: LicenseScanner, text: Column) -> Column:
    """Return an array of matches (``license``, ``dice``, ``start``, ``end``), best match first."""
    return_type = "array<struct<license: string, dice: double, start: int, end: int>>"
    return apply_text_udf(scanner.scan, return_type, text)


def scan_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Scan each document for license texts and notices.

    Returns ``doc_id``, the best ``license`` and its ``dice`` score, and all ``licenses`` and
    ``matches``. If nothing matches (e.g. null or empty text), ``license`` and ``dice`` are null and
    the arrays are empty. Rows with null or duplicate ids are preserved.
    """
    matches = license_matches(scanner or LicenseScanner(), col("text"))
    best_match = get("matches", 0)
    return documents.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        array_sort(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )
