"""Leading eigenpairs of a symmetric matrix via spectrum slicing (Parlett, The Symmetric Eigenvalue Problem).

By Sylvester's law of inertia, A - sI = LDL' has as many positive pivots in D as A has eigenvalues
above s. Bisection on that count isolates each requested eigenvalue in its own interval, Rayleigh
quotient iteration converges cubically within it, and two more counts verify the result's index.
"""

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_STEPS = 200


class EigenvalueCounter:
    """Counts eigenvalues above a shift.

    The matrix is first reduced to tridiagonal form by Householder reflections, which preserve its eigenvalues.
    The LDL' factorisation then takes linear time, and the pivots have the correct signs without any pivoting.
    """

    def __init__(self, matrix: np.ndarray):
        self._diagonal, self._couplings = [], [0.0]
        submatrix = np.array(matrix, float)
        while len(submatrix):
            self._diagonal.append(float(submatrix[0, 0]))
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._couplings.append(float(reflector @ reflector))
            if self._couplings[-1] > 0:
                reflector[0] += np.copysign(self._couplings[-1] ** 0.5, reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = 2 * np.outer(
                    reflector, product - (reflector @ product) * reflector
                )
                submatrix -= update + update.T
        self._smallest_pivot = float(np.finfo(float).tiny) * max(1.0, *self._couplings)

    def count_above(self, shift: float) -> int:
        pivot, n_positive = 1.0, 0
        for diagonal, off_diagonal_sq in zip(self._diagonal, self._couplings):
            pivot = diagonal - shift - off_diagonal_sq / pivot
            if abs(pivot) < self._smallest_pivot:
                pivot = -self._smallest_pivot
            n_positive += pivot > 0
        return n_positive


def leading_eigenpairs(
    matrix: np.ndarray, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Eigenvalues that aren't positive beyond rounding error are omitted, so there may be fewer than `n_pairs`.
    Repeated eigenvalues get orthogonal eigenvectors. Each eigenvector's largest-magnitude entry is positive.
    """
    values, vectors = [], np.empty((0, len(matrix)))
    scale = np.abs(matrix).sum(axis=1).max(initial=0)
    if scale > 0:
        # All eigenvalues of the scaled matrix lie between -1 and 1.
        matrix, tolerance = matrix / scale, 8 * len(matrix) * _EPSILON
        counter = EigenvalueCounter(matrix)
        for k in range(1, min(n_pairs, counter.count_above(4 * tolerance)) + 1):
            value, vector = _rayleigh_quotient_iteration(
                matrix, _EigenvalueInterval(counter, k, tolerance), vectors
            )
            values.append(value * scale)
            vectors = np.vstack(
                (vectors, vector * np.sign(vector[np.abs(vector).argmax()]))
            )
    return np.array(values), vectors


class _EigenvalueInterval:
    """An interval that isolates the `k`-th largest eigenvalue from all others not within `tolerance` of it."""

    def __init__(self, counter: EigenvalueCounter, k: int, tolerance: float):
        self._inertia = counter
        self.number = k
        self.resolution = tolerance
        self.low, self.high = 0.0, 1 + tolerance
        while (
            self.high - self.low > tolerance
            and counter.count_above(self.low) > counter.count_above(self.high) + 1
        ):
            self.halve()

    def halve(self) -> None:
        midpoint = (self.low + self.high) / 2
        if self._inertia.count_above(midpoint) >= self.number:
            self.low = midpoint
        else:
            self.high = midpoint

    def certifies(self, value: float) -> bool:
        """Return whether the eigenvalue counts confirm that `value` is the target eigenvalue, up to rounding error."""
        n_above, n_at_or_above = (
            self._inertia.count_above(value + sign * 2 * self.resolution)
            for sign in (1, -1)
        )
        return n_above < self.number <= n_at_or_above


def _rayleigh_quotient_iteration(
    matrix: np.ndarray, interval: _EigenvalueInterval, prev_vectors: np.ndarray
) -> tuple[float, np.ndarray]:
    """Find the eigenpair in `interval`, keeping the eigenvector orthogonal to `prev_vectors`.

    A quotient outside the interval would converge to another eigenvalue, so the midpoint is used as the shift instead.
    """
    vector = np.random.default_rng(interval.number).normal(size=len(matrix))
    quotient, prev_converged = np.inf, False
    for _ in range(_MAX_STEPS):
        shift = (
            quotient
            if interval.low < quotient < interval.high
            else (interval.low + interval.high) / 2
        )
        vector = _solve_shifted(matrix, shift, vector)
        # Orthogonalise twice: one pass is not enough under heavy cancellation, which repeated eigenvalues can cause.
        for _ in range(2):
            vector -= prev_vectors.T @ (prev_vectors @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        converged = (
            np.linalg.norm(matrix @ vector - quotient * vector) <= interval.resolution
        )
        if prev_converged and converged and interval.certifies(quotient):
            return quotient, vector
        prev_converged = converged
        interval.halve()
    raise ArithmeticError(f"eigenvalue {interval.number} could not be certified")


def _solve_shifted(matrix: np.ndarray, shift: float, vector: np.ndarray) -> np.ndarray:
    """Solve (matrix - shift * I) x = vector, perturbing the shift if it is exactly an eigenvalue."""
    try:
        return np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        return _solve_shifted(matrix, shift + 2 * _EPSILON, vector)
