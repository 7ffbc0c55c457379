"""Statistical tests of whether strings were sampled uniformly at random from their encoding's alphabet.

The tests follow Knuth, "The Art of Computer Programming", volume 2, section 3.3. Each is vectorized and returns
one p-value per string: the probability that a random string of the same length gives a result at least as extreme.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from reelmill.llm.batches import sizes_to_offsets, expand_group_indices

# Each encoding's alphabet, split into character classes. Encodings are ordered by increasing alphabet size.
ALPHABETS = {
    "decimal": (digits,),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/" + digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_" + digits, ascii_uppercase, ascii_lowercase),
}
_CHARACTERS = {
    encoding: frozenset("".join(char_classes))
    for encoding, char_classes in ALPHABETS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None if there is none.

    Letter-only tokens are treated as base62. They are far more likely to be words than keys that happen to lack
    digits, and testing against base62 exposes the missing digits.
    """
    if token.isascii() and token.isalpha():
        return "base62"
    token_chars = set(token)
    return next(
        (
            encoding
            for encoding, alphabet in _CHARACTERS.items()
            if token_chars <= alphabet
        ),
        None,
    )


def run_randomness_tests(tokens: Sequence[str], encoding: str) -> dict[str, np.ndarray]:
    """Return the tokens' p-values, keyed by test name. Tokens must have at least three characters."""
    char_classes = ALPHABETS[encoding]
    alphabet = "".join(char_classes).encode()
    symbol_ids = (
        "".join(tokens)
        .encode()
        .translate(bytes.maketrans(alphabet, bytes(range(len(alphabet)))))
    )
    strings = _EncodedStrings(
        np.frombuffer(symbol_ids, np.uint8).astype(np.int64),
        np.array([*map(len, tokens)]),
    )
    return {
        "symbol_uniformity": _symbol_uniformity(strings, len(alphabet)),
        "class_uniformity": _class_uniformity(
            strings, np.array([*map(len, char_classes)])
        ),
        "runs": _runs(strings, len(alphabet)),
        "serial_correlation": _serial_correlation(strings),
    }


def combined_p_values(tokens: Sequence[str], encoding: str) -> np.ndarray:
    """Return one Bonferroni-corrected p-value per token, which is valid even if the tests are dependent."""
    p_values = np.array([*run_randomness_tests(tokens, encoding).values()])
    return np.minimum(1, len(p_values) * p_values.min(axis=0))


class _EncodedStrings:
    """A batch of strings stored as a flat array of symbol ids."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.symbols = symbols
        self.lengths = lengths.astype(float)
        self.owners, positions = expand_group_indices(lengths)
        self.has_previous = positions > 0

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.lengths))

    def counts(self, alphabet_size: int) -> np.ndarray:
        num_bins = len(self.lengths) * alphabet_size
        return np.bincount(
            self.owners * alphabet_size + self.symbols, minlength=num_bins
        ).reshape(-1, alphabet_size)


def _symbol_uniformity(strings: _EncodedStrings, size: int) -> np.ndarray:
    """Run a chi-squared test on symbol frequencies.

    When a key is shorter than its alphabet, the standard distribution underestimates the tail probability. This
    test instead uses a chi-squared distribution matched to the exact variance and skewness for the string's length.
    """
    n = strings.lengths
    statistic = np.square(strings.counts(size)).sum(axis=1) * size / n - n
    variance = 2 * (size - 1) * (n - 1) / n
    third_moment = 2 * variance * (size + 2 * n - 6) / n
    dof = 8 * variance**3 / third_moment**2
    adjusted_statistic = np.maximum(
        0, dof + (statistic - (size - 1)) * np.sqrt(2 * dof / variance)
    )
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    cube_root_variance = 2 / (9 * dof)
    return _normal_survival(
        (np.cbrt(adjusted_statistic / dof) - 1 + cube_root_variance)
        / np.sqrt(cube_root_variance)
    )


def _class_uniformity(strings: _EncodedStrings, class_sizes: np.ndarray) -> np.ndarray:
    """Run a chi-squared test on digit, uppercase and lowercase counts, which has power even for short strings."""
    observed = np.add.reduceat(
        strings.counts(class_sizes.sum()), sizes_to_offsets(class_sizes)[:-1], axis=1
    )
    expected = np.outer(strings.lengths, class_sizes / class_sizes.sum())
    statistic = (np.square(observed - expected) / expected).sum(axis=1)
    return (
        np.exp(-statistic / 2)
        if len(class_sizes) == 3
        else 2 * _normal_survival(np.sqrt(statistic))
    )


def _runs(strings: _EncodedStrings, size: int) -> np.ndarray:
    """Run a two-sided Wald-Wolfowitz runs test, splitting symbols into the lower and upper half of the alphabet."""
    n = strings.lengths
    is_high = strings.symbols >= size / 2
    transitions = strings.sums((is_high != np.roll(is_high, 1)) & strings.has_previous)
    num_high = strings.sums(is_high)
    expected = 2 * num_high * (n - num_high) / n
    stddev = np.sqrt(np.maximum(expected * (expected - 1) / (n - 1), 1e-12))
    return 2 * _normal_survival(
        np.maximum(0, np.abs(transitions - expected) - 0.5) / stddev
    )


def _serial_correlation(strings: _EncodedStrings) -> np.ndarray:
    """Test for lag-1 autocorrelation, which detects sequential characters and keyboard patterns."""
    n = strings.lengths
    centred = strings.symbols - (strings.sums(strings.symbols) / n)[strings.owners]
    products = strings.sums(centred * np.roll(centred, 1) * strings.has_previous)
    correlation = products / np.maximum(strings.sums(np.square(centred)), 1e-12)
    return 2 * _normal_survival(
        np.abs(correlation + 1 / n) * n * np.sqrt(n - 1) / (n - 2)
    )


def _normal_survival(z: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(value) / 2 for value in (z / math.sqrt(2)).tolist()])
