"""Eigenvalues and eigenvectors of integer matrices from their exact characteristic polynomial.

The polynomial is computed modulo many primes, by reducing the matrix to Hessenberg form, and put
together by the Chinese remainder theorem. For a symmetric matrix all roots are real, so the sign
changes of the polynomial shifted by a number count the roots above that number exactly
(Descartes); halving intervals by that count gives each root to any precision. Inverse iteration in
fixed-point integers then finds the vectors that the shifted matrix sends to zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, prod

import numpy as np

#: Fraction bits to which a root is found, relative to the greatest root.
ROOT_BITS = 100
#: Fraction bits of the fixed-point numbers in inverse iteration.
VECTOR_BITS = 256


def primes() -> Iterator[int]:
    """Primes below 2**31, descending: products of two residues fit into 63 bits."""
    small = [p for p in range(2, 46341) if all(p % q for q in range(2, isqrt(p) + 1))]
    divisors = np.array(small)
    n = 2**31 - 1
    while n > 2**30:
        if (n % divisors).all():
            yield n
        n -= 2


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo the prime ``p``, from x**0 upwards."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for m in range(1, size - 1):
        nonzero = np.flatnonzero(h[m:, m - 1])
        if not len(nonzero):
            continue
        i = m + int(nonzero[0])
        if i != m:
            h[[i, m]] = h[[m, i]]
            h[:, [i, m]] = h[:, [m, i]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % p).sum(1)) % p
    # Row k: the polynomial of the leading k x k part.
    rows = np.zeros((size + 1, size + 1), np.int64)
    rows[0, 0] = 1
    for k in range(1, size + 1):
        rows[k, 1:] = rows[k - 1, :-1]
        weights = np.zeros(k, np.int64)
        weight = 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * weight % p
            if i:
                weight = weight * int(h[i, i - 1]) % p
        rows[k] = (rows[k] - (weights[:, None] * rows[:k] % p).sum(0)) % p
    return rows[size].tolist()


def primes_needed(matrix: np.ndarray) -> list[int]:
    """Primes whose product exceeds twice any coefficient, for a matrix without negative eigenvalues.

    Coefficients sum up to the product of (1 + eigenvalue), at most (1 + mean eigenvalue) ** size.
    """
    size = len(matrix)
    limit = 2 * (2 + int(matrix.trace()) // max(size, 1)) ** size
    found, product = [], 1
    for p in primes():
        if product > limit:
            return found
        found.append(p)
        product *= p
    raise OverflowError("the matrix is too large for its polynomial to be found modulo 31-bit primes")


def from_remainders(remainders: dict[int, list[int]]) -> list[int]:
    """The polynomial with the given coefficients modulo each prime."""
    whole = prod(remainders)
    parts = [(whole // p * pow(whole // p, -1, p), values) for p, values in remainders.items()]
    sums = [sum(part * values[k] for part, values in parts) % whole for k in range(len(parts[0][1]))]
    return [s - whole if 2 * s > whole else s for s in sums]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots, repeated ones counted each time, exceed ``at``; all roots have to be real."""
    shifted = polynomial[::-1]  # from the highest power down
    for end in range(len(shifted), 1, -1):
        carry = shifted[0]
        for k in range(1, end):
            carry = shifted[k] = shifted[k] + at * carry
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def greatest_roots(polynomial: list[int], most: int, guesses: list[float]) -> tuple[list[int], int]:
    """The greatest positive roots, descending, as multiples of 2**-bits, and bits.

    Guesses near the roots save steps; each is bracketed by counting before it is relied upon.
    """
    size = len(polynomial) - 1
    positive = size - next(k for k, c in enumerate(polynomial) if c)
    top = max(-polynomial[-2], 1)  # the trace bounds every root
    bits = max(0, ROOT_BITS - top.bit_length())
    scaled = [c << bits * (size - k) for k, c in enumerate(polynomial)]
    found: list[int] = []
    for place in range(min(most, positive)):
        low, high = 0, (top << bits) + 1  # more than ``place`` roots exceed low, no more than that exceed high
        if place < len(guesses) and guesses[place] > 0:
            guess, width = int(guesses[place] * 2.0**16) << bits >> 16, max(1, (top << bits) >> 44)
            if guess > width and roots_above(scaled, guess - width) > place:
                low = guess - width
            if roots_above(scaled, guess + width) <= place:
                high = guess + width
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) > place else (low, middle)
        found.append(high)
    return found, bits


def null_vectors(matrix: np.ndarray, root: int, bits: int, count: int) -> list[np.ndarray]:
    """``count`` orthogonal unit vectors that (matrix - root) sends to nearly zero; root is given in 2**-bits."""
    one = 1 << VECTOR_BITS
    size = len(matrix)
    scale = max(int(matrix.trace()), 1).bit_length()  # entries below 1 keep the numbers short
    work = np.array([[int(v) << VECTOR_BITS for v in row] for row in matrix], object)
    work[np.arange(size), np.arange(size)] -= root << VECTOR_BITS - bits
    work = work >> scale
    order = np.arange(size)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(work[k + i, k]))
        work[[k, pivot]] = work[[pivot, k]]
        order[[k, pivot]] = order[[pivot, k]]
        if not work[k, k]:
            work[k, k] = 1
        if k + 1 < size:
            factor = np.array([(v << VECTOR_BITS) // work[k, k] for v in work[k + 1 :, k]], object)
            work[k + 1 :, k + 1 :] -= factor[:, None] * work[k, k + 1 :] >> VECTOR_BITS
            work[k + 1 :, k] = factor
    found: list[np.ndarray] = []
    start = np.random.default_rng(size)
    for _ in range(count):
        vector = np.array([int(v) << VECTOR_BITS - 40 for v in start.integers(-(2**40), 2**40, size)], object)
        for _ in range(4):
            vector = vector[order]
            for k in range(1, size):
                vector[k] -= int((work[k, :k] * vector[:k]).sum()) >> VECTOR_BITS
            for k in range(size - 1, -1, -1):
                rest = vector[k] - (int((work[k, k + 1 :] * vector[k + 1 :]).sum()) >> VECTOR_BITS)
                vector[k] = (rest << VECTOR_BITS) // work[k, k]
            for _ in range(2):
                length = max(isqrt(int((vector * vector).sum())), 1)
                vector = np.array([(int(v) << VECTOR_BITS) // length for v in vector], object)
                for other in found:
                    vector = vector - (other * (int((vector * other).sum()) >> VECTOR_BITS) >> VECTOR_BITS)
        found.append(vector)
    return [np.array([int(v) / one for v in vector]) for vector in found]
