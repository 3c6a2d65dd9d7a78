"""Closed-form algebra of small symmetric matrices, element by element.

Used where each series has one small linear system (its normal equations), so that
those of many series are solved together, as arrays.
"""

from __future__ import annotations

import numpy as np


def sym2_inverse(a: np.ndarray, b: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inverse of ``[[a, b], [b, d]]``: returns ``(det, i00, i01, i11)``."""
    det = a * d - b * b
    return det, d / det, -b / det, a / det


def sym3_inverse(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray, e: np.ndarray, f: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inverse of ``[[a, b, c], [b, d, e], [c, e, f]]``.

    Returns ``(det, i00, i01, i02, i11, i12, i22)`` from the adjugate.
    """
    c00 = d * f - e * e
    c01 = c * e - b * f
    c02 = b * e - c * d
    det = a * c00 + b * c01 + c * c02
    return (
        det,
        c00 / det,
        c01 / det,
        c02 / det,
        (a * f - c * c) / det,
        (b * c - a * e) / det,
        (a * d - b * b) / det,
    )
