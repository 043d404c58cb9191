"""Environment and session configuration for the queries and the pipeline."""

import logging
import os
from pathlib import Path

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# Spark redacts config values whose key contains "secret".
PSEUDONYM_KEY_CONF = "spark.catalogrec.pseudonym.secret"
PUBLIC_PSEUDONYM_KEY = "public key for trial runs"


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the path to the tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and fall back to a public default."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or PUBLIC_PSEUDONYM_KEY
