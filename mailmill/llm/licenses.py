"""Detect licence notices using a positional inverted index of their rarest words.

Word rarity is measured on the corpus. Each template is indexed by its key-phrase word with the highest
inverse document frequency (IDF), along with that word's position. Each occurrence of an indexed word in
a document gives a candidate template and start position. The candidate is scored by which template
words appear near their expected positions, and its key phrases must match word for word. Because key
phrases are required, the index lookup has no false negatives.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from mailmill.llm.arrays import (
    TokenizedTexts,
    build_byte_class_table,
    build_struct_lists,
)
from mailmill.llm.license_templates import FAMILY_NAMES, NOTICES
from mailmill.llm.tasks import (
    chunks,
    apply_text_kernel,
    sanitised_text,
    with_struct_fields,
)

_ALPHANUMERIC = build_byte_class_table(
    bytes(set(range(128)) - set((string.ascii_letters + string.digits).encode()))
)
_RESULT_SCHEMA = "n_words long, matches array<struct<word: long, template: int, label: string, score: double>>"


@dataclass(frozen=True)
class Template:
    """A tokenized licence notice and the word ranges of its key phrases."""

    label: str
    words: tuple[bytes, ...]
    key_phrases: tuple[range, ...]

    @classmethod
    def parse(cls, label: str, notice: str) -> "Template":
        words, key_phrases = [], []
        for i, part in enumerate(re.split(r"[{}]", notice)):
            tokens = (
                TokenizedTexts(pa.array([part]), _ALPHANUMERIC, fold_case=True)
                .strings()
                .to_pylist()
            )
            if i % 2 and tokens:
                key_phrases.append(range(len(words), len(words) + len(tokens)))
            words += tokens
        if not key_phrases:
            raise ValueError(f"the notice for {label} needs a key phrase in braces")
        return cls(label, tuple(words), tuple(key_phrases))


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = FAMILY_NAMES + NOTICES,
    min_score: float = 0.6,
    slack: int = 3,
) -> DataFrame:
    """Add `n_words`, licence `matches`, their sorted distinct `labels`, and the highest `score` (0 if none).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each match has
    `word` (the zero-based word offset of the key phrase containing the rarest word), `template` (its index
    in `notices`), `label` and `score` (the IDF-weighted fraction of template words found within `slack`
    words of their expected position). Matches are sorted by `word`, then by `template`.

    Null or empty text has no words or matches, and empty input returns an empty DataFrame. Duplicate rows
    each count towards document frequencies. Documents are scanned twice, for frequencies and for matches,
    and are never shuffled. A task loads each text in full, using up to 40 times its size in memory.
    """
    templates = [Template.parse(label, notice) for label, notice in notices]
    vocabulary = sorted({word for template in templates for word in template.words})
    index = RareWordIndex(
        templates, inverse_document_frequencies(docs, vocabulary), min_score, slack
    )
    scanned = with_struct_fields(docs, apply_text_kernel(index.search, _RESULT_SCHEMA))
    score = coalesce(array_max("matches.score"), lit(0.0))
    return scanned.withColumns(
        {"labels": array_sort(array_distinct("matches.label")), "score": score}
    )


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: Sequence[bytes]
) -> dict[bytes, float]:
    """Compute each word's smoothed IDF over all documents. Each task emits one partial count per word."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for chunk in chunks(batches):
            words = TokenizedTexts(chunk["text"], _ALPHANUMERIC, fold_case=True)
            offsets, ids = _lookup_words(words, vocabulary)
            present = np.zeros((len(chunk), len(vocabulary)), bool)
            present[words.owner[offsets], ids] = True
            counts += np.append(present.sum(axis=0), len(chunk))
        yield pa.record_batch({"word": np.arange(len(counts)), "n_docs": counts})

    partial_counts = docs.select(sanitised_text().alias("text")).mapInArrow(
        count_documents, "word long, n_docs long"
    )
    totals = defaultdict(int, partial_counts.groupBy("word").sum("n_docs").collect())
    return {
        word: 1 + math.log((1 + totals[len(vocabulary)]) / (1 + totals[i]))
        for i, word in enumerate(vocabulary)
    }


class RareWordIndex:
    """Inverted index from each template's rarest required word to `(template, key phrase, position)` postings."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[bytes, float],
        min_score: float,
        slack: int,
    ):
        self.templates = templates
        self.idf = idf
        self.min_score = min_score
        self.slack = slack
        self.postings: dict[bytes, list[tuple[int, range, int]]] = defaultdict(list)
        for template_id, template in enumerate(templates):
            required = [
                (phrase, position)
                for phrase in template.key_phrases
                for position in phrase
            ]
            phrase, position = max(
                required, key=lambda entry: idf[template.words[entry[1]]]
            )
            self.postings[template.words[position]].append(
                (template_id, phrase, position)
            )

    def search(self, texts: pa.Array) -> dict:
        words = TokenizedTexts(texts, _ALPHANUMERIC, fold_case=True)
        vocabulary = list(self.idf)
        offsets, ids = _lookup_words(words, vocabulary)
        # Leave gaps between texts so that a match cannot cross a document boundary.
        gap = 2 * (
            max((len(template.words) for template in self.templates), default=0)
            + self.slack
        )
        doc_starts = words.bounds + gap * np.arange(len(words.bounds))
        order = np.argsort(
            ids.astype(np.min_scalar_type(len(vocabulary))), kind="stable"
        )
        split_points = np.searchsorted(ids[order], np.arange(1, len(vocabulary)))
        positions = dict(
            zip(
                vocabulary,
                np.split((offsets + gap * words.owner[offsets])[order], split_points),
            )
        )

        starts = [np.empty(0, np.int64)]
        template_ids = [np.empty(0, np.int32)]
        scores = [np.empty(0)]
        for word, postings in self.postings.items():
            for template_id, phrase, position in (
                postings if len(positions[word]) else ()
            ):
                start, score = self._verify(
                    self.templates[template_id],
                    phrase,
                    positions[word] - position,
                    positions,
                )
                starts.append(start + phrase.start)
                template_ids.append(np.full(len(start), template_id, np.int32))
                scores.append(score)
        starts, template_ids, scores = map(
            np.concatenate, (starts, template_ids, scores)
        )
        order = np.lexsort((template_ids, starts))
        doc = np.searchsorted(doc_starts, starts[order], "right") - 1
        template_ids = template_ids[order]
        labels = pa.array(
            [template.label for template in self.templates], pa.string()
        ).take(template_ids)
        fields = {
            "word": starts[order] - doc_starts[doc],
            "template": template_ids,
            "label": labels,
            "score": scores[order],
        }
        return {
            "n_words": words.counts,
            "matches": build_struct_lists(doc, len(texts), **fields),
        }

    def _verify(
        self,
        template: Template,
        indexed_phrase: range,
        starts: np.ndarray,
        positions: Mapping,
    ) -> tuple:
        """Return the candidate `starts` at which the template matches, and their scores."""

        def filter_exact_matches(phrase: range, starts: np.ndarray) -> np.ndarray:
            for position in phrase:
                starts = starts[
                    _has_position_within_slack(
                        positions[template.words[position]], starts + position, 0
                    )
                ]
            return starts

        starts = filter_exact_matches(indexed_phrase, starts)
        for phrase in template.key_phrases:
            if len(starts) and phrase != indexed_phrase:
                phrase_matches = filter_exact_matches(
                    phrase, positions[template.words[phrase.start]] - phrase.start
                )
                starts = starts[
                    _has_position_within_slack(phrase_matches, starts, self.slack)
                ]
        missing_idf = np.zeros(len(starts))
        for position, word in enumerate(template.words if len(starts) else ()):
            missing_idf += self.idf[word] * ~_has_position_within_slack(
                positions[word], starts + position, self.slack
            )
        scores = 1 - missing_idf / sum(self.idf[word] for word in template.words)
        return starts[scores >= self.min_score], scores[scores >= self.min_score]


def _lookup_words(
    words: TokenizedTexts, vocabulary: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token offsets and vocabulary ids of the words found in `vocabulary`."""
    ids = (
        pc.index_in(words.strings(), pa.array(vocabulary, pa.large_binary()))
        .fill_null(-1)
        .to_numpy()
    )
    return np.flatnonzero(ids >= 0), ids[ids >= 0]


def _has_position_within_slack(
    positions: np.ndarray, expected: np.ndarray, slack: int
) -> np.ndarray:
    return np.searchsorted(positions, expected + slack, "right") > np.searchsorted(
        positions, expected - slack
    )
