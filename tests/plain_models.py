"""Reference inference for the archive's ONNX models, run one window at a time without Spark."""

import json

import numpy as np
import onnxruntime
from tokenizers import Tokenizer

from tests.support import stored


class ReferenceModel:
    def __init__(self, archive: str, name: str):
        files = {
            row["filepath"].removeprefix(f"{name}/"): row["content"]
            for row in stored(archive, "model_files")
        }
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(files["model.onnx"], options)
        self.tokenizer = Tokenizer.from_str(files["tokenizer.json"].decode())
        self.config = json.loads(files["config.json"])

    def output(self, token_ids: list[int]) -> np.ndarray:
        input_ids = np.array([token_ids])
        return self.session.run(
            None, {"input_ids": input_ids, "attention_mask": np.ones_like(input_ids)}
        )[0][0]

    def vector(self, text: str | None) -> list[float] | None:
        token_ids = self.tokenizer.encode(text or "").ids
        window_size = self.config["max_pieces"]
        windows = [
            token_ids[start : start + window_size]
            for start in range(0, len(token_ids), window_size)
        ]
        if not windows:
            return None
        return np.average(
            list(map(self.output, windows)), axis=0, weights=list(map(len, windows))
        ).tolist()

    def chunks(self, text: str | None) -> list[tuple]:
        """Return `(start_word, n_words, chunk, entity_type)` per entity, using windows that overlap by 32 tokens."""
        encoding = self.tokenizer.encode(text or "")
        window_size = self.config["max_pieces"]
        scores, start = [], 0
        while len(scores) < len(encoding):
            left_context = 16 if start else 0
            scores[start + left_context :] = self.output(
                encoding.ids[start : start + window_size]
            )[left_context:]
            start += window_size - 32
        tags = {}
        for word_id, token_scores in zip(encoding.word_ids, scores, strict=True):
            tags.setdefault(word_id, self.config["labels"][token_scores.argmax()])
        words, entities = (text or "").split(), []
        for pos, tag in tags.items():
            if tag.startswith("I-") and tags.get(pos - 1, "O")[2:] == tag[2:]:
                entities[-1][1].append(words[pos])
            elif tag != "O":
                entities.append((pos, [words[pos]], tag[2:]))
        return [
            (pos, len(entity_words), " ".join(entity_words), entity_type)
            for pos, entity_words, entity_type in entities
        ]
