"""Eigenvalues and eigenvectors of a symmetric integer matrix without negative ones, from its exact characteristic polynomial.

The polynomial is found modulo many primes, by reduction to Hessenberg form, and put
together by the Chinese remainder theorem. All its roots are real, so the number of sign
changes in the coefficients of ``p(x + a)`` is exactly the number of roots above ``a``;
that isolates every root, repeated ones included, and the sign of ``p`` then narrows it
down to as many bits as are asked for. Eigenvectors are the null space of the matrix less
the root, found by inverse iteration in long decimals, so close eigenvalues do no harm.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from fractions import Fraction
from math import comb

import numpy as np

_PRIMES_BELOW = 1 << 31  # products of two residues fit in 63 bits
_ROOT_BITS = 200
_DIGITS = 100


def _is_prime(n: int) -> bool:
    """Exact for odd numbers from 9 to 2**32 (bases 2, 7 and 61)."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    for base in (2, 7, 61):
        x = pow(base, (n - 1) >> twos, n)
        if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_for(trace: int, size: int) -> list[int]:
    """Enough primes to tell every coefficient of a ``size`` x ``size`` matrix without negative eigenvalues."""
    # The k-th coefficient is largest when all eigenvalues are equal.
    most = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes, product, n = [], 1, _PRIMES_BELOW - 1
    while product <= 2 * most:
        if _is_prime(n):
            primes.append(n)
            product *= n
        n -= 2
    return primes


def polynomial_modulo(matrix: list[list[int]], primes: list[int]) -> np.ndarray:
    """Coefficients, constant first, of the characteristic polynomial: one row for each prime."""
    size, many = len(matrix), np.arange(len(primes))
    p = np.array(primes, dtype=np.int64)[:, None]
    h = np.array([[[x % prime for x in row] for row in matrix] for prime in primes], dtype=np.int64)
    for k in range(1, size - 1):
        pivot = k + np.argmax(h[:, k:, k - 1] != 0, axis=1)
        h[many, pivot], h[many, k] = h[many, k], h[many, pivot]
        h[many, :, pivot], h[many, :, k] = h[many, :, k], h[many, :, pivot]
        inverse = np.array([pow(int(x), -1, prime) if x else 0 for x, prime in zip(h[:, k, k - 1], primes)])
        times = h[:, k + 1 :, k - 1] * inverse[:, None] % p
        h[:, k + 1 :] = (h[:, k + 1 :] - times[:, :, None] * h[:, None, k] % p[:, :, None]) % p[:, :, None]
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * times[:, None] % p[:, :, None]).sum(2)) % p
    # Polynomials of the leading blocks, each from those before it.
    blocks = np.zeros((size + 1, len(primes), size + 1), dtype=np.int64)
    blocks[0, :, 0] = 1
    for k in range(1, size + 1):
        blocks[k, :, 1:] = blocks[k - 1, :, :-1]
        below = np.ones((len(primes), 1), dtype=np.int64)
        for i in range(k, 0, -1):
            factor = h[:, i - 1, k - 1, None] * below % p
            blocks[k] = (blocks[k] - factor * blocks[i - 1] % p) % p
            if i > 1:
                below = below * h[:, i - 1, i - 2, None] % p
    return blocks[size]


def join_residues(residues: np.ndarray, primes: list[int]) -> list[int]:
    """The integers of least size that have the given residues: one column for each integer."""
    product = 1
    for prime in primes:
        product *= prime
    parts = [product // prime * pow(product // prime, -1, prime) for prime in primes]
    found = [sum(int(r) * part for r, part in zip(column, parts)) % product for column in residues.T]
    return [x - product if 2 * x > product else x for x in found]


def _roots_above(polynomial: list[int], a: int) -> int:
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += a * shifted[j + 1]
    signs = [x > 0 for x in shifted if x]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def _value(polynomial: list[int], x: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * x + c
    return total


def largest_roots(polynomial: list[int], count: int, bits: int = _ROOT_BITS) -> list[Fraction]:
    """The ``count`` largest positive roots, falling, repeated ones as often as they occur.

    ``polynomial`` is monic and all its roots are real, none below zero. Roots are exact to ``bits`` bits.
    """
    degree, roots = len(polynomial) - 1, []
    top = 1 + abs(polynomial[-2]) if degree else 1  # no root exceeds their sum
    above = {0: _roots_above(polynomial, 0), top: 0}
    for k in range(min(count, above[0])):
        low = max(a for a, n in above.items() if n > k)
        high = min(a for a, n in above.items() if n <= k)
        scaled, scale, n_low, n_high = polynomial, 0, above[low], above[high]
        while low.bit_length() < bits:
            if high - low == 1:  # go on in steps half as wide
                scale += 1
                scaled = [c << (degree - j) for j, c in enumerate(scaled)]
                low, high = 2 * low, 2 * high
            middle = (low + high) // 2
            if n_low - n_high == 1:
                sign = _value(scaled, middle) * (-1) ** n_high
                n = n_high if sign >= 0 else n_low
            else:
                n = _roots_above(scaled, middle)
            if not scale:
                above[middle] = n
            low, high, n_low, n_high = (middle, high, n, n_high) if n > k else (low, middle, n_low, n)
        roots.append(Fraction(low + high, 2 << scale))
    return roots


def _solve(rows: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a nearly singular system; a pivot of zero counts as a very small one."""
    rows, right, size = rows.copy(), right.copy(), len(rows)
    least = max(abs(x) for x in rows.flat).scaleb(-_DIGITS) or Decimal(1)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        for m in (rows, right):
            m[[k, pivot]] = m[[pivot, k]]
        rows[k, k] = rows[k, k] or least
        times = rows[k + 1 :, k] / rows[k, k]
        rows[k + 1 :, k:] -= times[:, None] * rows[k, k:]
        right[k + 1 :] -= times[:, None] * right[k]
    for k in reversed(range(size)):
        right[k] = (right[k] - rows[k, k + 1 :] @ right[k + 1 :]) / rows[k, k]
    return right


def null_vectors(matrix: list[list[int]], root: Fraction, count: int) -> np.ndarray:
    """``count`` unit vectors at right angles that the matrix multiplies by ``root``, as rows.

    The entry of greatest size of each is positive.
    """
    size = len(matrix)
    with localcontext() as context:
        context.prec = _DIGITS
        rows = np.array([[Decimal(x) for x in row] for row in matrix], dtype=object)
        rows[np.diag_indices(size)] -= Decimal(root.numerator) / Decimal(root.denominator)
        start = np.random.default_rng(0).integers(-1000, 1000, (size, count))
        vectors = np.array([[Decimal(int(x)) for x in row] for row in start], dtype=object)
        for _ in range(3):
            vectors = _solve(rows, vectors)
            for k in range(count):
                for _ in range(2):
                    vectors[:, k] -= vectors[:, :k] @ (vectors[:, :k].T @ vectors[:, k]) if k else Decimal(0)
                vectors[:, k] /= (vectors[:, k] @ vectors[:, k]).sqrt()
    found = vectors.T.astype(float)
    return found * np.sign(found[np.arange(count), np.argmax(np.abs(found), axis=1)])[:, None]


def leading_pairs(matrix: list[list[int]], polynomial: list[int], count: int) -> tuple[list[Fraction], np.ndarray]:
    """The ``count`` largest positive eigenvalues and their unit eigenvectors, as rows."""
    roots = largest_roots(polynomial, count)
    groups: list[list[Fraction]] = []
    for root in roots:
        if groups and groups[-1][0] - root <= root / (1 << (_ROOT_BITS - 8)):
            groups[-1].append(root)
        else:
            groups.append([root])
    found = [null_vectors(matrix, group[0], len(group)) for group in groups]
    return roots, np.concatenate(found) if found else np.zeros((0, len(matrix)))
