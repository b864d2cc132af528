"""Synthetic credentials in publicly documented formats, used as training data for format inference.

The values are randomly generated and are not real secrets.
"""

import random
import string

_ALPHANUMERIC = string.ascii_letters + string.digits
_URL_SAFE = _ALPHANUMERIC + "-_"

# Each format is a sequence of string literals and (alphabet, min length, max length) fields.
_FORMATS = {
    "github": ("ghp_", (_ALPHANUMERIC, 36, 36)),
    "gitlab": ("glpat-", (_URL_SAFE, 20, 20)),
    "google": ("AIza", (_URL_SAFE, 35, 35)),
    "npm": ("npm_", (_ALPHANUMERIC, 36, 36)),
    "slack": (
        "xoxb-",
        (string.digits, 10, 13),
        "-",
        (string.digits, 10, 13),
        "-",
        (_ALPHANUMERIC, 24, 24),
    ),
    "stripe": ("sk_live_", (_ALPHANUMERIC, 24, 99)),
    "jwt": (
        "eyJ",
        (_URL_SAFE, 17, 50),
        ".eyJ",
        (_URL_SAFE, 20, 90),
        ".",
        (_URL_SAFE, 43, 43),
    ),
}


def generate_synthetic_credentials(
    per_format: int = 200, seed: int = 0
) -> dict[str, list[str]]:
    """Generate ``per_format`` synthetic credentials for each format, keyed by format name."""
    rng = random.Random(seed)

    def render_part(part: str | tuple[str, int, int]) -> str:
        if isinstance(part, str):
            return part
        alphabet, min_length, max_length = part
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    return {
        name: ["".join(map(render_part, parts)) for _ in range(per_format)]
        for name, parts in _FORMATS.items()
    }
