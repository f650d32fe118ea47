"""Small document tables with odd rows."""

from __future__ import annotations

import os

import pytest

from corpus_rows import ODD_TEXTS, prose, table


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None) for i, t in enumerate(ODD_TEXTS)]
    rows += [(100 + i, prose(i, 30 * i), "s1") for i in range(12)]
    rows += [(105, prose(5, 150), "s1"), (None, prose(77, 60), "s2"), (None, None, None), (200, prose(3, 30_000), "s0")]
    return table(spark, rows).repartition(3).cache()
