"""Synthetic labelled credentials that cover common formats even when a corpus has no labels for them."""

import random
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

_BASE62_CHARS = ascii_letters + digits
_URL_SAFE_CHARS = _BASE62_CHARS + "-_"
_HEX_CHARS = digits + "abcdef"

# Publicly documented token formats, as (prefixes, alphabet, length of the random suffix).
CREDENTIAL_FORMATS = {
    "aws_key_id": (("AKIA", "ASIA"), ascii_uppercase + digits, 16),
    "digitalocean_token": (("dop_v1_", "doo_v1_"), _HEX_CHARS, 64),
    "github_token": (("ghp_", "gho_", "ghu_", "ghs_"), _BASE62_CHARS, 36),
    "gitlab_token": (("glpat-",), _URL_SAFE_CHARS, 20),
    "google_api_key": (("AIza",), _URL_SAFE_CHARS, 35),
    "huggingface_token": (("hf_",), ascii_letters, 34),
    "npm_token": (("npm_",), _BASE62_CHARS, 36),
    "shopify_token": (("shpat_", "shpss_"), _HEX_CHARS, 32),
    "stripe_key": (("sk_live_", "sk_test_", "rk_live_"), _BASE62_CHARS, 24),
}


def generate_synthetic_credentials(
    spark: SparkSession, samples_per_label: int = 300
) -> DataFrame:
    """Return deterministic random ``label, value`` samples for each format. None of them are real credentials."""
    rng = random.Random(0)
    samples = [
        (label, rng.choice(prefixes) + "".join(rng.choices(alphabet, k=length)))
        for label, (prefixes, alphabet, length) in CREDENTIAL_FORMATS.items()
        for _ in range(samples_per_label)
    ]
    return spark.createDataFrame(samples, "label string, value string")
