"""Training run configuration."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from pathlib import Path

import yaml

from sqlassay.errors import require
from sqlassay.operators.encoding import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_MAX_LENGTH,
    require_batch_size,
    require_max_length,
)
from sqlassay.operators.splitting import DEFAULT_SEED


@dataclass(frozen=True)
class TrainingConfig:
    """Truncation, batching and schedule settings. Only the base names of the train and validation files are used."""

    train_file: str = "train.jsonl"
    validation_file: str = "val.jsonl"
    max_seq_length: int = DEFAULT_MAX_LENGTH
    batch_size: int = DEFAULT_BATCH_SIZE
    gradient_accumulation_steps: int = 8
    epochs: int = 1
    warmup_ratio: float = 0.05
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_max_length(self.max_seq_length)
        require_batch_size(self.batch_size)
        require(
            self.gradient_accumulation_steps >= 1,
            "At least one batch must go into an optimizer step.",
        )
        require(self.epochs >= 1, "There must be at least one epoch.")
        require(
            0 <= self.warmup_ratio <= 1, "The warm-up ratio must lie between 0 and 1."
        )


def read_training_config(path: str | Path) -> TrainingConfig:
    """Load a YAML config. Unknown keys are ignored so that the file can be shared with a trainer."""
    settings = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
    field_names = {field.name for field in dataclasses.fields(TrainingConfig)}
    return TrainingConfig(
        **{name: value for name, value in settings.items() if name in field_names}
    )
