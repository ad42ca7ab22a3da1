"""Reading the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR.

    It is read where the job starts and sent to the tasks, which need not see the folder.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
