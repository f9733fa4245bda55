"""Neural network training state: per-epoch metrics, early stopping and checkpointing."""

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from mailmill.sources.filesystem import SharedPath

_CHECKPOINT_FILE_PATTERN = re.compile(r"epoch-(\d+)\.json")


@dataclass(frozen=True)
class Validation:
    """Settings for holding out a `share` of the vectors to select the epoch with the lowest validation loss.

    Identical vectors go to the same split. With `patience`, training stops after that many epochs without improvement.
    """

    share: float = 0.1
    patience: int | None = None

    def __post_init__(self):
        if not 0 < self.share < 1 or (self.patience is not None and self.patience < 1):
            raise ValueError(
                "the validation share must lie between 0 and 1, and patience must be positive"
            )

    def ends(self, history: Sequence["Epoch"]) -> bool:
        return (
            self.patience is not None
            and len(history) - best_epoch(history) >= self.patience
        )


class Epoch(NamedTuple):
    """Macro-averaged cross-entropy and recall at the end of an epoch, evaluated without dropout."""

    training_loss: float
    training_recall: float
    validation_loss: float
    validation_recall: float


def best_epoch(history: Sequence[Epoch]) -> int:
    """Return the 1-based number of the first epoch with the lowest validation loss, or 0 if `history` is empty."""
    return (
        min(range(len(history)), key=lambda i: history[i].validation_loss, default=-1)
        + 1
    )


@dataclass
class Progress:
    """Current weights, the best epoch's weights (`kept`), and Adam optimiser state (Kingma and Ba, 2015)."""

    parameters: np.ndarray
    kept: np.ndarray
    momentum: np.ndarray
    energy: np.ndarray
    n_steps: int = 0
    n_epochs: int = 0
    history: list[Epoch] = field(default_factory=list)

    @classmethod
    def starting_at(cls, parameters: np.ndarray) -> "Progress":
        return cls(
            parameters, parameters, np.zeros_like(parameters), np.zeros_like(parameters)
        )

    def step(self, gradient: np.ndarray, step_size: float) -> None:
        self.n_steps += 1
        self.momentum += 0.1 * (gradient - self.momentum)
        self.energy += 0.001 * (gradient**2 - self.energy)
        first_moment = self.momentum / (1 - 0.9**self.n_steps)
        second_moment = self.energy / (1 - 0.999**self.n_steps)
        self.parameters = self.parameters - step_size * first_moment / (
            np.sqrt(second_moment) + 1e-8
        )

    def end_epoch(self, metrics: Epoch | None) -> None:
        """Record the epoch and update the best weights. Without `metrics`, the latest epoch counts as the best."""
        self.n_epochs += 1
        if metrics:
            self.history.append(metrics)
        if not metrics or best_epoch(self.history) == self.n_epochs:
            self.kept = self.parameters


class Checkpoints:
    """Stores `Progress` in a shared folder, as one small file per epoch.

    `run_config` holds everything that affects training, as JSON-serialisable values. Each configuration has its
    own subfolder, so changing the data or settings restarts training instead of resuming another run's weights.
    """

    def __init__(self, folder: SharedPath, run_config: object):
        self._folder = (
            folder
            / hashlib.sha256(
                json.dumps(run_config, sort_keys=True).encode()
            ).hexdigest()
        )

    def save(self, progress: Progress) -> None:
        state = json.dumps(vars(progress), default=np.ndarray.tolist)
        (self._folder / f"epoch-{progress.n_epochs}.json").create_text(state)

    def latest(self, max_epochs: int) -> Progress | None:
        saved_epochs = (
            int(match[1])
            for match in map(_CHECKPOINT_FILE_PATTERN.fullmatch, self._folder.names())
            if match
        )
        if not (
            latest_epoch := max(
                (epoch for epoch in saved_epochs if epoch <= max_epochs), default=0
            )
        ):
            return None
        state = json.loads((self._folder / f"epoch-{latest_epoch}.json").read_text())
        arrays = {
            name: np.array(state[name])
            for name in ("parameters", "kept", "momentum", "energy")
        }
        return Progress(
            **{
                **state,
                **arrays,
                "history": [Epoch(*metrics) for metrics in state["history"]],
            }
        )
