"""The largest eigenvalues and their eigenvectors of a symmetric matrix of whole numbers, by exact arithmetic.

The characteristic polynomial is found modulo many primes, where nothing is
rounded, and put together by the Chinese remainder theorem. All its roots are real,
so the signs of its coefficients, moved to start at a point, tell how many roots lie
above that point. Roots are isolated and narrowed down by that, equal ones included.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Binary digits that eigenvalues and eigenvectors are worked out to.
PRECISION = 160

_PRIMES_BELOW = 1 << 31


def primes(count: int) -> list[int]:
    """The ``count`` largest primes below 2^31, found by a sieve of as many numbers as needed."""
    span = 32 * count + 1000
    first = _PRIMES_BELOW - span
    possible = np.ones(span, bool)
    for divisor in range(2, math.isqrt(_PRIMES_BELOW) + 1):
        possible[-first % divisor :: divisor] = False
    return (np.flatnonzero(possible)[::-1][:count] + first).tolist()


def polynomials_modulo(matrix: np.ndarray, moduli: list[int]) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo each prime, highest power first: a row for each prime.

    The matrix is brought to Hessenberg form (zeros below the first subdiagonal) by
    row and column steps that keep the polynomial. All primes are worked on together.
    """
    p = np.array(moduli)[:, None]
    h = np.array([matrix % modulus for modulus in moduli], dtype=np.int64)
    each, size = np.arange(len(moduli)), matrix.shape[0]

    def inverse(values: np.ndarray) -> np.ndarray:
        return np.array([pow(int(v), -1, m) if v else 0 for v, m in zip(values, moduli)])[:, None]

    for k in range(1, size - 1):
        pivot = k + (h[:, k:, k - 1] != 0).argmax(1)
        h[each, k], h[each, pivot] = h[each, pivot], h[each, k]
        h[each, :, k], h[each, :, pivot] = h[each, :, pivot], h[each, :, k]
        factors = h[:, k + 1 :, k - 1] * inverse(h[:, k, k - 1]) % p
        h[:, k + 1 :] = (h[:, k + 1 :] - factors[:, :, None] * h[:, k, None, :]) % p[:, :, None]
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factors[:, None, :] % p[:, :, None]).sum(2)) % p

    # Determinants of x minus the leading parts, each from the smaller ones.
    leading = np.zeros((size + 1, len(moduli), size + 1), np.int64)  # lowest power first
    leading[0, :, 0] = 1
    for k in range(1, size + 1):
        leading[k, :, 1:] = leading[k - 1, :, :-1]
        path = np.ones((len(moduli), 1), np.int64)
        for row in range(k - 1, -1, -1):
            leading[k] = (leading[k] - h[:, row, k - 1, None] * path % p * leading[row]) % p
            path = path * h[:, row, row - 1, None] % p if row else path
    return leading[size][:, ::-1]


def characteristic_polynomial(session: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), highest power first; Spark deals out the primes.

    No eigenvalue of ``matrix`` may be negative. Then no coefficient is larger than
    if all eigenvalues were equal, which tells how many primes are enough.
    """
    size = len(matrix)
    largest = (1 + int(matrix.trace()) // size + 1) ** size
    moduli = primes(2 * largest.bit_length() // 61 + 2)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = [moduli[i] for i in batch["id"].to_pylist()]
            if part:
                found = polynomials_modulo(matrix, part).tolist()
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(found, pa.list_(pa.int64()))], ["prime", "remainders"])

    tasks = min(len(moduli), session.sparkContext.defaultParallelism)
    parts = session.range(0, len(moduli), 1, tasks).mapInArrow(solve, "prime long, remainders array<long>").collect()
    product = math.prod(moduli)
    shares = [product // part.prime * pow(product // part.prime, -1, part.prime) for part in parts]
    sums = [sum(s * part.remainders[k] for s, part in zip(shares, parts)) % product for k in range(size + 1)]
    return [value - product if 2 * value > product else value for value in sums]


class RealRoots:
    """The roots of a polynomial that has only real ones, none negative, in steps of ``2 ** -scale``."""

    def __init__(self, coefficients: list[int], largest: int):
        self.scale = max(0, PRECISION - largest.bit_length())
        self.coefficients = [c << self.scale * k for k, c in enumerate(coefficients)]
        self.top = (largest + 1) << self.scale
        self.counts: dict[int, int] = {}

    def above(self, point: int) -> int:
        """How many roots are larger than ``point``: the changes of sign once the polynomial starts there."""
        if point not in self.counts:
            moved = list(self.coefficients)
            for last in range(len(moved), 1, -1):
                for k in range(1, last):
                    moved[k] += point * moved[k - 1]
            signs = [c > 0 for c in moved if c]
            self.counts[point] = sum(a != b for a, b in zip(signs, signs[1:]))
        return self.counts[point]

    def value(self, point: int) -> int:
        total = 0
        for c in self.coefficients:
            total = total * point + c
        return total

    def root(self, place: int) -> int:
        """The root at this place, the largest being 1, rounded up to a whole step."""
        low, high = -1, self.top
        while high - low > 1 and self.above(low) - self.above(high) > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.above(middle) >= place else (low, middle)
        sign = -1 if self.above(high) % 2 else 1  # between this root and the next larger one
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.value(middle) * sign >= 0 else (middle, high)
        return high


def _unit(vector: np.ndarray) -> np.ndarray:
    """``vector`` at length 1, in steps of 2^-PRECISION."""
    length = math.isqrt(int(vector @ vector))
    return (vector << PRECISION) // length


def null_vector(matrix: np.ndarray, others: list[np.ndarray], seed: int) -> np.ndarray:
    """A unit vector that the nearly singular ``matrix`` takes to almost nothing, at right angles to ``others``.

    Inverse iteration: solving for a random vector again and again leaves the part
    that the matrix shrinks most. Whole numbers stand for fractions throughout.
    """
    size = len(matrix)
    upper, order, steps = matrix.copy(), [], []
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(upper[k + i, k]))
        upper[[k, pivot]] = upper[[pivot, k]]
        upper[k, k] = upper[k, k] or 1
        factors = (upper[k + 1 :, k] << PRECISION) // upper[k, k]
        upper[k + 1 :] -= (factors[:, None] * upper[k]) >> PRECISION
        order.append(pivot)
        steps.append(factors)

    def solved(right: np.ndarray) -> np.ndarray:
        right = right.copy()
        for k in range(size):
            right[[k, order[k]]] = right[[order[k], k]]
            right[k + 1 :] -= (steps[k] * right[k]) >> PRECISION
        found = np.zeros(size, object)
        for k in reversed(range(size)):
            found[k] = ((right[k] << PRECISION) - upper[k, k + 1 :] @ found[k + 1 :]) // upper[k, k]
        return found

    draw = random.Random(seed)
    vector = _unit(np.array([draw.getrandbits(32) - (1 << 31) for _ in range(size)], object))
    for _ in range(3):
        vector = _unit(solved(vector))
        for _ in range(2):
            for other in others:
                vector = vector - ((vector @ other >> PRECISION) * other >> PRECISION)
            vector = _unit(vector)
    return vector


def largest_components(session: SparkSession, matrix: np.ndarray, most: int) -> list[tuple[float, np.ndarray]]:
    """Up to ``most`` pairs of an eigenvalue's share of the trace and its unit eigenvector, largest first.

    ``matrix`` holds Python integers, is symmetric and has no negative eigenvalues.
    Eigenvalues of 0 are left out. Equal ones are listed each, with vectors at right
    angles. A vector's largest entry is positive.
    """
    trace = int(matrix.trace())
    if not trace:
        return []
    roots = RealRoots(characteristic_polynomial(session, matrix), trace)
    found, vectors = [], []
    for place in range(1, min(most, roots.above(0)) + 1):
        root = roots.root(place)
        shifted = (matrix << roots.scale) - np.diag(np.full(len(matrix), root, object))
        vectors.append(null_vector(shifted, vectors, place))
        vector = np.array([int(v) / (1 << PRECISION) for v in vectors[-1]])
        found.append((root / (trace << roots.scale), vector * np.sign(vector[np.abs(vector).argmax()])))
    return found
