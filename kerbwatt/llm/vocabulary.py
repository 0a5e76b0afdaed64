"""Load tokenizer vocabularies."""

from __future__ import annotations

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its id per line.

    Defaults to ``byte_bpe_50k.tiktoken`` in the ``TOKENIZER_DIR`` directory. The file is read once
    on the driver, so executors do not need access to it.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
    )
    entries = (line.split() for line in file.read_bytes().splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}
