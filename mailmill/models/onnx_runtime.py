"""File handling and executor-side inference for transformer models exported to ONNX.

A model is a shared folder with `model.onnx`, `tokenizer.json` and `config.json`. The config names the
output labels in `labels` or `id2label`, and may set `max_pieces`, the maximum sequence length in
subword tokens. Executors need the optional `onnxruntime` and `tokenizers` packages.
"""

import hashlib
import json
from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import SparkSession

from mailmill.sources.files import read_file
from mailmill.sources.filesystem import SharedPath
from mailmill.sources.locations import Location

_MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
_DEFAULT_MAX_TOKENS = 512


class ModelFolder:
    """A driver-side handle to a model's files."""

    def __init__(self, spark: SparkSession, path: str, max_pieces: int | None = None):
        self._folder = SharedPath(spark, path).require()
        self._files = {
            name: self._folder / name
            for name in _MODEL_FILES
            if (self._folder / name).exists()
        }
        config = (
            json.loads(self._files["config.json"].read_text())
            if "config.json" in self._files
            else {}
        )
        id2label = config.get("id2label", {})
        self.labels = config.get("labels") or [
            id2label[str(index)] for index in range(len(id2label))
        ]
        self.max_pieces = max_pieces or config.get("max_pieces") or _DEFAULT_MAX_TOKENS

    def identity(self, *settings: int) -> str:
        """Return a path-independent fingerprint of the file contents and the settings that affect predictions."""
        payload = repr(
            (
                [file.checksum() for file in self._files.values()],
                self.max_pieces,
                settings,
            )
        )
        return f"onnx-{hashlib.sha256(payload.encode()).hexdigest()[:32]}"

    def copy_to(self, target: SharedPath) -> None:
        for name, file in self._files.items():
            file.copy_to(target / name)

    def write(self, folder: str) -> dict:
        """Copy the files into a saved model's folder and return the settings needed to load them."""
        self.copy_to(SharedPath(self._folder.spark, folder))
        return {"max_tokens": self.max_pieces}

    def runtime(self, batch_size: int) -> "Runtime":
        return Runtime(Location.of(self._folder), self.max_pieces, batch_size)


class Runtime:
    """Runs a model inside a task. It is serialized without the model files and loads each one lazily."""

    def __init__(self, location: Location, max_pieces: int, batch_size: int):
        self._location = location
        self._max_pieces = max_pieces
        self._batch_size = batch_size

    def _read(self, name: str) -> bytes:
        filesystem, folder = self._location.open()
        return read_file(filesystem, f"{folder}/{name}")

    @cached_property
    def _tokenizer_and_padding(self) -> tuple:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._read("tokenizer.json").decode())
        padding_id = (tokenizer.padding or {}).get("pad_id", 0)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer, padding_id

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self._read("model.onnx"), options, onnxruntime.get_available_providers()
        )

    @cached_property
    def _frame(self) -> tuple[list[int], list[int]]:
        """The IDs of the special tokens, such as [CLS] and [SEP], that the tokenizer adds before and after a text."""
        sample = self._tokenizer_and_padding[0].encode("a")
        content_positions = [
            i
            for i, sequence_id in enumerate(sample.sequence_ids)
            if sequence_id is not None
        ]
        return (
            sample.ids[: content_positions[0]],
            sample.ids[content_positions[-1] + 1 :],
        )

    @property
    def window_pieces(self) -> int:
        """The maximum number of tokens per window, excluding special tokens."""
        return self._max_pieces - sum(map(len, self._frame))

    def split(self, text: str | list[str]):
        """Tokenize a whole text or list of words. Batch encoding would start a thread per core in every task."""
        tokenizer, _ = self._tokenizer_and_padding
        return tokenizer.encode(
            text, is_pretokenized=isinstance(text, list), add_special_tokens=False
        )

    def run(self, windows: Sequence[Sequence[int]], pooled: bool) -> list[np.ndarray]:
        """Return each window's per-token outputs, excluding special tokens, or one output per window if `pooled`.

        Windows of similar length are batched together to minimize padding.
        """
        (prefix_ids, suffix_ids), (_, padding_id) = (
            self._frame,
            self._tokenizer_and_padding,
        )
        sorted_indices = sorted(range(len(windows)), key=lambda i: len(windows[i]))
        outputs = [None] * len(windows)
        for start in range(0, len(windows), self._batch_size):
            batch_indices = sorted_indices[start : start + self._batch_size]
            rows = [[*prefix_ids, *windows[i], *suffix_ids] for i in batch_indices]
            mask = np.arange(len(rows[-1])) < np.array([[len(row)] for row in rows])
            ids = np.full(mask.shape, padding_id, np.int64)
            ids[mask] = np.concatenate(rows)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            model_outputs = self._session.run(
                None,
                {node.name: inputs[node.name] for node in self._session.get_inputs()},
            )
            for i, row, output in zip(
                batch_indices, rows, model_outputs[0], strict=True
            ):
                if pooled:
                    outputs[i] = (
                        output[: len(row)].mean(axis=0) if output.ndim == 2 else output
                    )
                else:
                    outputs[i] = output[len(prefix_ids) : len(row) - len(suffix_ids)]
        return outputs

    def mean_outputs(self, texts: Sequence[str | None]) -> list[np.ndarray | None]:
        """Return each text's mean output over consecutive windows, weighted by token count, or None if it has no tokens."""
        window_size = self.window_pieces
        token_ids = (self.split(text or "").ids for text in texts)
        windows_per_text = [
            [
                ids[start : start + window_size]
                for start in range(0, len(ids), window_size)
            ]
            for ids in token_ids
        ]
        outputs = iter(
            self.run(
                [window for windows in windows_per_text for window in windows],
                pooled=True,
            )
        )

        def weighted_mean(windows: list[list[int]]) -> np.ndarray:
            return sum(
                len(window) * next(outputs).astype(float) for window in windows
            ) / sum(map(len, windows))

        return [
            weighted_mean(windows) if windows else None for windows in windows_per_text
        ]
