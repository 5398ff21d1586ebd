"""4-bit quantized unit vectors, for pruning candidate pairs without shuffling the full vectors.

The first byte of a sketch stores its angular quantization error. By the triangle inequality, the
angle between two vectors is at least the angle between their sketches minus both errors, so
pruning produces no false negatives.
"""

from __future__ import annotations

import math

import numpy as np

# Components are quantized to integers in [-QUANTIZATION_LEVELS, QUANTIZATION_LEVELS].
QUANTIZATION_LEVELS = 7
# Angles are rounded up to a multiple of this step (in radians) so that they fit in one byte.
ANGLE_STEP = 1 / 80
ROUNDING_TOLERANCE = 1e-9


def sketch(unit_vectors: np.ndarray) -> list[bytes]:
    """Quantize each row of ``unit_vectors`` into a packed sketch."""
    quantized = np.rint(
        QUANTIZATION_LEVELS
        * unit_vectors
        / np.abs(unit_vectors).max(axis=1, keepdims=True)
    )
    cosines = (unit_vectors * quantized).sum(axis=1) / np.linalg.norm(quantized, axis=1)
    error_steps = np.arccos(cosines.clip(-1, 1)) // ANGLE_STEP + 1
    nibbles = np.pad(
        quantized + QUANTIZATION_LEVELS, [(0, 0), (0, unit_vectors.shape[1] % 2)]
    )
    packed = np.column_stack([error_steps, 16 * nibbles[:, ::2] + nibbles[:, 1::2]])
    return [row.tobytes() for row in packed.astype(np.uint8)]


def may_reach_similarity(
    sketches: np.ndarray,
    dimension: int,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of ``left`` x ``right`` index pairs whose cosine similarity may reach ``threshold``."""
    packed = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
    nibbles = np.stack(np.divmod(packed[:, 1:], 16), axis=2).reshape(len(packed), -1)
    vectors = nibbles[:, :dimension] - float(QUANTIZATION_LEVELS)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    max_angle = min(math.acos(threshold) + 2 * ANGLE_STEP * packed[:, 0].max(), math.pi)
    return vectors[left] @ vectors[right].T >= math.cos(max_angle) - ROUNDING_TOLERANCE
