"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column
from pyspark.sql import functions as F

from addrecon.llm.merkle import TreeSpec
from addrecon.llm.mixing import MixConfig, cycled_weights
from addrecon.llm.repeats import PassageThreshold
from addrecon.llm.sharding import ShardingConfig

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

#: End-of-sequence token appended to each document in the token files.
EOS_TOKEN_ID = 2

#: Minimum score at which a document is classified as toxic.
TOXICITY_THRESHOLD = 0.7

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 3

#: Minimum length of a duplicate passage, in bytes.
MIN_REPEAT_BYTES = 400

#: The pipeline also removes shorter duplicate passages of more than 50 words. The detection window
#: is small enough that such a passage fills it even if every word has only three letters.
PASSAGE_THRESHOLD = PassageThreshold(words=51, size=MIN_REPEAT_BYTES)
PASSAGE_WINDOW = 200

MIX_CONFIG = MixConfig(cycled_weights([1, 2, 3]), share=1.0, epochs=3)

SHARDING_CONFIG = ShardingConfig(shards=8, balance="rows")

#: The manifest covers every document column, with one binary Merkle tree per language.
MANIFEST_SPEC = TreeSpec(("doc_id", "source", "lang", "n_chars", "text"), group="lang")

#: Minimum cosine similarity at which two vectors are near duplicates.
DUPLICATE_COSINE_THRESHOLD = 0.93

#: Vectors whose id is a multiple of the stride are used as k-nearest-neighbour queries.
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass the folder that holds {filename}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, filename)


def is_held_out() -> Column:
    """Return a predicate for the one-third holdout split. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
