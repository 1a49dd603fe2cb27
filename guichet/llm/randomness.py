"""Statistical tests for whether a token was sampled uniformly from its encoding's alphabet."""

import math
import string
from collections import Counter
from itertools import pairwise

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# The character classes of each encoding, from the smallest alphabet to the largest. A token must
# contain a character from the first class to match, so a plain word is not classified as Base32.
ENCODINGS = {
    "decimal": ("01234", "56789"),
    "hex": (_DIGITS, "abcdef"),
    "upper_hex": (_DIGITS, "ABCDEF"),
    "base32": ("234567", _UPPER),
    "base36": (_DIGITS, _LOWER),
    "upper_base36": (_DIGITS, _UPPER),
    "letters": (_LOWER, _UPPER),
    "base62": (_UPPER, _LOWER, _DIGITS),
    "base64": ("+/", _UPPER, _LOWER, _DIGITS),
    "base64url": ("-_", _UPPER, _LOWER, _DIGITS),
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that matches the token, or None."""
    token_chars = set(token)
    for name, classes in ENCODINGS.items():
        if not token_chars.isdisjoint(classes[0]) and token_chars.issubset(
            "".join(classes)
        ):
            return name
    return None


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the p-values of the three tests using Fisher's method.

    The result is approximately uniform for random tokens.
    """
    tests = (uniformity, runs, serial_correlation)
    neg_log_p = -sum(
        math.log(max(test(token, ENCODINGS[encoding]), 1e-100)) for test in tests
    )
    return min(1.0, math.exp(-neg_log_p) * (1 + neg_log_p + neg_log_p**2 / 2))


def uniformity(token: str, classes: tuple[str, ...]) -> float:
    """Return the chi-squared p-value of the character counts (Wilson-Hilferty approximation)."""
    alphabet_size = sum(map(len, classes))
    statistic = sum(n * n for n in Counter(token).values()) * alphabet_size / len(
        token
    ) - len(token)
    variance = 2 / (9 * (alphabet_size - 1))
    z_score = (math.cbrt(statistic / (alphabet_size - 1)) - 1 + variance) / math.sqrt(
        variance
    )
    return math.erfc(z_score / math.sqrt(2)) / 2


def runs(token: str, classes: tuple[str, ...]) -> float:
    """Return the p-value of a runs test on character classes. Words and names have long runs."""
    class_ids = {
        char: index for index, members in enumerate(classes) for char in members
    }
    class_probs = [len(members) / len(class_ids) for members in classes]
    p_same_pair, p_same_triple = (
        sum(prob**power for prob in class_probs) for power in (2, 3)
    )
    n_pairs = len(token) - 1
    n_same_class = sum(
        class_ids[left] == class_ids[right] for left, right in pairwise(token)
    )
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return _two_sided_p_value(
        (n_same_class - n_pairs * p_same_pair) / math.sqrt(variance)
    )


def serial_correlation(token: str, classes: tuple[str, ...]) -> float:
    """Test character ranks for lag-1 autocorrelation, as in ``abcdef`` or ``a9a9a9``."""
    alphabet = "".join(classes)
    mean = (len(alphabet) - 1) / 2
    variance = (len(alphabet) ** 2 - 1) / 12
    ranks = [alphabet.index(char) - mean for char in token]
    product_sum = sum(left * right for left, right in pairwise(ranks))
    return _two_sided_p_value(product_sum / variance / math.sqrt(len(token) - 1))


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
