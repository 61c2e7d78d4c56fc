"""Compute text embeddings with a caller-supplied sentence embedding model."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from wiretone.models import TextModel
from wiretone.plans.inference import InferenceStep, apply_inference_step
from wiretone.schemas import TEXT_DIM, VECTOR, struct


def embed_texts(
    df: DataFrame,
    text_col: str,
    load_model: Callable[[], TextModel],
    dim: int = TEXT_DIM,
    batch_size: int = 64,
) -> DataFrame:
    """Replace `text_col` with `text_embedding` and `error` columns. Texts go to the model in batches, untruncated."""

    def load_step() -> InferenceStep:
        model = load_model()

        def encode(texts: list[str | None]) -> list[tuple]:
            if None in texts:
                raise ValueError("no text")
            vectors = np.asarray(model(texts), dtype=np.float32)
            if vectors.shape != (len(texts), dim):
                raise ValueError(f"the model gave no vector of {dim} values")
            return [(vector,) for vector in vectors]

        return encode

    return apply_inference_step(
        df, text_col, load_step, struct(text_embedding=VECTOR), batch_size
    )
