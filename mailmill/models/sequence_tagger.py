"""An entity tagger that decodes all tags of a text jointly.

Tagged independently, the words of "Ada Marsh Bank" look like a person followed by a company. This model
combines per-word emission scores with tag transition scores, and uses the Viterbi algorithm to find the
highest-scoring sequence. One informative word can therefore determine the type and span of a whole entity.
"""

import math
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, arrow_udf, lit, posexplode

from mailmill.functions.vectors import as_matrix
from mailmill.models.mentions import OUTSIDE_TAG, content_fingerprint, merge_tags
from mailmill.models.scoring import SCALE
from mailmill.models.word_tagger import WordTagger, count_word_features
from mailmill.sources.scratch import Workspace


class SequenceTagger:
    """Viterbi tagger where `transitions[a][b]` scores the transition from tag a to tag b. The start state is O.

    Transitions without a score are forbidden; for example, an I- tag may only follow a tag of the same entity type.
    """

    def __init__(self, words: WordTagger, transitions: dict[str, dict[str, float]]):
        self.words = words
        self.transitions = transitions

    @classmethod
    def fit(cls, examples: DataFrame, min_count: int = 1) -> "SequenceTagger":
        """Fit count-based emission and transition scores on one `(id, text, loc, org, per)` row per email."""
        with Workspace(examples.sparkSession) as workspace:
            feature_counts = count_word_features(examples, workspace)
            word_tagger = WordTagger.from_labelled(feature_counts, min_count)
            transition_counts = feature_counts.words_by("previous", "label")

        def score_transitions(previous: str) -> dict[str, float]:
            allowed = (
                tag
                for tag in word_tagger.tags
                if not tag.startswith("I-") or tag[2:] == previous[2:]
            )
            smoothed = {
                tag: transition_counts.get((previous, tag), 0) + 1 for tag in allowed
            }
            return {
                tag: math.log(count / sum(smoothed.values()))
                for tag, count in smoothed.items()
            }

        return cls(
            word_tagger,
            {
                tag: score_transitions(tag)
                for tag in sorted({OUTSIDE_TAG, *word_tagger.tags})
            },
        )

    @cached_property
    def identity(self) -> str:
        scores = self.words.weights.withColumn(
            "transitions", lit(repr(self.transitions))
        )
        return f"sequences-{scores.agg(content_fingerprint(scores)).first()[0]}"

    def tag(self, texts: DataFrame) -> DataFrame:
        """Extract entity mentions from `(id, text)` rows. All words are scored and remain grouped by text."""
        tags = self.words.tags
        scored = self.words.text_scores(texts).filter(lit(bool(tags)))
        log_probs = [
            [self.transitions[prev].get(tag, -np.inf) for tag in tags]
            for prev in (OUTSIDE_TAG, *tags)
        ]
        start_scores, transitions = np.split(np.rint(SCALE * np.array(log_probs)), [1])

        @arrow_udf("array<string>")
        def decode(emissions: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(emissions).to_numpy()
            best_tags = viterbi_decode(
                as_matrix(pc.list_flatten(emissions)),
                lengths,
                start_scores[0],
                transitions,
            )
            return pa.ListArray.from_arrays(
                np.append(0, np.cumsum(lengths)), pa.array(tags).take(best_tags)
            )

        word_tags = arrays_zip("word", decode("totals").alias("tag"))
        return merge_tags(
            scored.select("id", posexplode(word_tags)).select("id", "pos", "col.*")
        )

    def write(self, folder: str) -> dict:
        return {**self.words.write(folder), "transitions": self.transitions}

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, transitions: dict, **settings
    ) -> "SequenceTagger":
        return cls(WordTagger.read(spark, folder, **settings), transitions)


def viterbi_decode(
    emissions: np.ndarray,
    lengths: Sequence[int],
    start_scores: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Run batched Viterbi decoding and return each word's tag index in the best sequence for its text.

    `emissions` has a row per word, with texts concatenated, and a column per tag. `start_scores` scores
    a text's first tag, and `transitions[a, b]` scores the transition from tag a to tag b.
    """
    lengths = np.asarray(lengths, np.int64)
    longest_first = np.argsort(-lengths)
    offsets = (np.cumsum(lengths) - lengths)[longest_first]
    # Texts are sorted by descending length, so those still active at each position form a prefix.
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    backpointers = np.zeros(emissions.shape, np.int16)
    scores = np.tile(np.asarray(start_scores, float), (len(lengths), 1))
    for pos, n in enumerate(n_active):
        if pos:
            path_scores = scores[:n, :, None] + transitions
            backpointers[offsets[:n] + pos], scores[:n] = path_scores.argmax(
                axis=1
            ), path_scores.max(axis=1)
        scores[:n] += emissions[offsets[:n] + pos]

    best_tags = np.zeros(len(emissions), np.int16)
    current_tags = scores.argmax(axis=1)
    for pos, n in reversed(list(enumerate(n_active))):
        best_tags[offsets[:n] + pos] = current_tags[:n]
        current_tags[:n] = backpointers[offsets[:n] + pos, current_tags[:n]]
    return best_tags
