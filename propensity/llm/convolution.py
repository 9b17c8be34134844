"""Pattern matching by exact integer convolution, vectorised over many short patterns.

A pattern ``x`` occurs in a window ``y`` at offset ``o`` if and only if the sum of ``(x[j] - y[o + j]) ** 2`` is zero.
The cross term is a correlation, which a number-theoretic transform (NTT) computes exactly for all offsets.
"""

from functools import partial

import numpy as np

# (prime, primitive root) pairs. Each prime is below 2**32 and congruent to 1 modulo 2**27.
_PRIMES = ((3_221_225_473, 5), (3_489_660_929, 3), (2_281_701_377, 3))
MAX_WINDOW = 1 << 27


def find_occurrences(patterns: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask of where each pattern matches its window, for all offsets below the pattern length.

    Both arrays hold one sequence per column, with values below 2**31. The window length must be a power of two and
    twice the pattern length. Sums are computed modulo enough primes for their product to exceed the largest
    possible sum, so a sum that is zero modulo all of them is exactly zero.
    """
    if len(windows) > MAX_WINDOW:
        raise ValueError(f"a window cannot be longer than {MAX_WINDOW}")
    patterns = patterns.astype(np.uint64)
    windows = windows.astype(np.uint64)
    max_sum = (
        len(patterns) * int(max(patterns.max(initial=0), windows.max(initial=0))) ** 2
    )
    is_match = np.ones(patterns.shape, bool)
    modulus = 1
    for prime, generator in _PRIMES:
        is_match &= sum_squared_differences(patterns, windows, prime, generator) == 0
        if (modulus := modulus * prime) > max_sum:
            break
    return is_match


def sum_squared_differences(
    patterns: np.ndarray, windows: np.ndarray, prime: int, generator: int
) -> np.ndarray:
    """Compute the sum of squared differences for each (offset, pattern), modulo ``prime``."""
    pattern_len = len(patterns)
    window_len = len(windows)
    mod = partial(_fast_mod, prime=prime)
    root = pow(generator, (prime - 1) // window_len, prime)
    reversed_patterns = np.vstack([patterns[::-1], np.zeros_like(patterns)])
    spectrum = mod(
        transform(reversed_patterns, root, prime) * transform(windows, root, prime)
    )
    unscaled = transform(spectrum, pow(root, -1, prime), prime)[
        pattern_len - 1 : window_len - 1
    ]
    cross_terms = mod(unscaled * (-2 * pow(window_len, -1, prime) % prime))
    prefix_sums = np.cumulative_sum(
        mod(windows * windows), axis=0, include_initial=True
    )
    return mod(
        mod(patterns * patterns).sum(axis=0)
        + prefix_sums[pattern_len:window_len]
        - prefix_sums[:pattern_len]
        + cross_terms
    )


def transform(values: np.ndarray, root: int, prime: int) -> np.ndarray:
    """Compute the NTT of each column. The order of ``root`` modulo ``prime`` must equal the column length."""
    size = len(values)
    twiddles = np.ones(1, np.uint64)
    while 2 * len(twiddles) < size:
        twiddles = np.append(
            twiddles, _fast_mod(twiddles * pow(root, len(twiddles), prime), prime)
        )

    # Axis 0 holds the completed transforms of interleaved subsequences; each butterfly stage merges them in pairs.
    partials = values[None]
    while (half := partials.shape[1] // 2) > 0:
        even = partials[:, :half]
        odd = _fast_mod(partials[:, half:] * twiddles[::half, None, None], prime)
        partials = np.concatenate([even + odd, even + (prime - odd)])
        # Unsigned subtraction wraps on underflow, so the smaller of the two values is the residue.
        partials = np.minimum(partials, partials - prime)
    return partials[:, 0]


def _fast_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime`` via floor division, which is several times faster in NumPy for a constant divisor."""
    return values - values // prime * prime
