"""Settings shared by the predefined corpus queries and the corpus pipeline."""

import warnings

from pyspark.sql import SparkSession

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# Spark redacts the values of config keys that contain "secret".
PSEUDONYM_KEY_SETTING = "spark.orderloom.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "a public key for trial runs"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config.

    If it is unset, warn and fall back to a publicly known default that lets anyone reverse the pseudonyms.
    """
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_KEY_SETTING} is not set, so pseudonyms are made with a public key",
        stacklevel=2,
    )
    return _INSECURE_DEFAULT_KEY
