"""Statistical tests of whether a token was sampled uniformly from an encoding's alphabet."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Character classes of each encoding, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (ascii_uppercase, digits, ascii_lowercase),
    "base64": (ascii_uppercase, digits + "+/", ascii_lowercase),
    "base64url": (ascii_uppercase, digits + "-_", ascii_lowercase),
}
_SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate("".join(classes))}
    for name, classes in ENCODINGS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None.

    Alphabetic tokens are treated as base62, since every long word would otherwise match a
    single-case encoding.
    """
    if token.isalpha():
        return "base62"
    symbols = set(token)
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def compute_p_values(token: str, encoding: str) -> dict[str, float]:
    """Return each test's p-value under the null hypothesis that the token is uniformly random."""
    values, n = _SYMBOL_VALUES[encoding], len(token)
    alphabet_size = len(values)
    symbol_counts = Counter(token)
    symbol_chi2 = (
        alphabet_size / n * sum(count * count for count in symbol_counts.values()) - n
    )
    # Most symbols never occur in a short token, so also test uniformity over character classes.
    class_chi2 = -n
    for char_class in ENCODINGS[encoding]:
        count = sum(
            count for symbol, count in symbol_counts.items() if symbol in char_class
        )
        class_chi2 += count * count * alphabet_size / (n * len(char_class))

    centred = [values[symbol] - (alphabet_size - 1) / 2 for symbol in token]
    products = [left * right for left, right in pairwise(centred)]
    sign_changes = sum(product < 0 for product in products)
    variance = (alphabet_size * alphabet_size - 1) / 12
    return {
        "symbols": _chi_squared_tail(symbol_chi2, alphabet_size - 1),
        "classes": _chi_squared_tail(class_chi2, len(ENCODINGS[encoding]) - 1),
        "runs": _normal_tails((2 * sign_changes - (n - 1)) / math.sqrt(n - 1)),
        "serial": _normal_tails(sum(products) / variance / math.sqrt(n - 1)),
    }


def combined_p_value(token: str, encoding: str) -> float:
    """Combine the p-values by Fisher's method: near uniform for random tokens, tiny for words."""
    p_values = compute_p_values(token, encoding).values()
    if min(p_values) <= 0:
        return 0.0
    return _chi_squared_tail(-2 * sum(map(math.log, p_values)), 2 * len(p_values))


def _normal_tails(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the upper-tail probability using the finite series for integer degrees of freedom."""
    half_statistic = max(statistic, 0) / 2
    is_odd = dof % 2
    tail = math.erfc(math.sqrt(half_statistic)) if is_odd else 0.0
    term = math.exp(-half_statistic) * (
        2 * math.sqrt(half_statistic / math.pi) if is_odd else 1
    )
    for step in range(dof // 2):
        tail += term
        term *= half_statistic / (step + 1 + is_odd / 2)
    return min(tail, 1.0)
