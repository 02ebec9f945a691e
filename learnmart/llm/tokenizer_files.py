"""Where tokenizer definitions come from."""

from __future__ import annotations

import os

from tokenizers import Tokenizer


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """A tokenizer definition (a few megabytes of JSON), read once here and shipped to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def load_tokenizer(spec: str) -> Tokenizer:
    """The tokenizer of a definition, for whole texts and for one thread: Spark gives each core a task of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
